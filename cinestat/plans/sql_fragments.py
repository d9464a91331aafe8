"""DuckDB expressions shared by the checking statements that tests compare with.

Each query that can be stated in SQL keeps that statement next to its
DataFrame code; these fragments spell the common column rules once.
"""

# Calendar year of the first ten characters of publish_date as YYYY-MM-DD.
YEAR = (
    "CASE WHEN regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(year(try_strptime(substr({c}, 1, 10), '%Y-%m-%d')) AS INTEGER) END"
)

# Percentage return on cost, for rows with cost > 0 and income present.
PROFIT = "(CAST({i} - {c} AS DOUBLE) / CAST({c} AS DOUBLE) * 100)"

# Runs of characters outside the white space set.
RUNS = (
    r"regexp_extract_all({c}, '[^\t-\r\x1c-\x1f\x20\x{85}\x{a0}\x{1680}"
    r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')"
)

# Five-year period label aligned on 2000.
PERIOD = (
    "(lpad(CAST(2000 + 5 * CAST(floor(({y} - 2000) / 5) AS INTEGER) AS VARCHAR), 4, '0') || '-' || "
    "lpad(CAST(2004 + 5 * CAST(floor(({y} - 2000) / 5) AS INTEGER) AS VARCHAR), 4, '0'))"
)


def year(col: str = "publish_date") -> str:
    return YEAR.format(c=col)


def profit(cost: str = "cost", income: str = "income") -> str:
    return PROFIT.format(c=cost, i=income)


def runs(col: str = "description") -> str:
    return RUNS.replace("{c}", col)


def words(col: str = "description") -> str:
    """Number of runs."""
    return f"CAST(len({runs(col)}) AS INTEGER)"


def period(year_expr: str) -> str:
    return PERIOD.format(y=year_expr)
