"""Secrets in texts: known forms, and strings that pass for random.

Known forms are assignments to names such as ``password`` or ``api_key``,
access key ids and long hexadecimal strings. Beyond those, every long run of
letters and digits is a candidate and goes through a battery of tests, each
with the null hypothesis that the string was written, not drawn:

* chi-squared uniformity: how evenly the alphabet of the inferred encoding
  (hexadecimal, base 32 or base 64) is used, against the unevenness of writing;
* runs: how often lower case, upper case and digits take turns, against the
  long runs of words and numbers;
* serial dependence: how many neighbours are usual in writing, such as common
  pairs of letters, two digits or repeated symbols.

All three statistics spread with the length of the string, so short strings
give weaker evidence. Fisher's method combines the three into one p-value, so
that a weak test does not outvote the others. The Benjamini-Hochberg procedure
within bands of encoding and length bounds the share of false alarms over the
whole corpus; it needs only a table of rounded p-values per band, whose size
does not depend on the corpus.

Positions count code points, ends are exclusive. Null texts count as empty.
Rows are judged alike however often they repeat; keys are not looked at.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cinestat.llm.common import let, read_table, stored
from cinestat.llm.spans import count_kind, in_order, match_spans, written

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
LONG_HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "random"]
MIN_VALUE_CHARS = 8
FALSE_ALARMS = 0.01
P_STEPS = 200                # p-values are rounded up to powers of 10 ** 0.1

# Per encoding: its symbols in order of value, and how often two symbols of a
# written string are the same one (1 / number of symbols for a random string).
ENCODINGS = [
    ("hex", "0123456789abcdef", 0.11),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.065),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.05),
]

# The letters that commonly follow each letter in writing.
FOLLOWERS = {
    "a": "abcdegilmnprstu", "b": "aceilou", "c": "acehiklort", "d": "adeios", "e": "abcdefgijlmnoprstvx", "f": "aefio",
    "g": "aeinr", "h": "aehinorst", "i": "abcdeglmnoprstvx", "j": "s", "k": "e", "l": "aeilosty", "m": "aeimop",
    "n": "acdeghilnorstu", "o": "bcdfilmnprstuw", "p": "aehilortu", "q": "u", "r": "acegimnorstuy", "s": "acehilopstu",
    "t": "acehiloprstuy", "u": "eilmnprstx", "v": "aei", "w": "hi", "x": "t", "y": "p",
}
ALPHABET = "abcdefghijklmnopqrstuvwxyz"
USUAL_PAIR = "(?=%s)" % "|".join(
    ["[0-9][0-9]", "[+/_-].", ".[+/_-]", r"(.)\1"]
    + [f"[{a}{a.upper()}][{b}]|{a.upper()}[{b.upper()}]" for a, b in FOLLOWERS.items()]
    + [pair for a, b in zip(ALPHABET, ALPHABET[1:]) for pair in (a + b, (a + b).upper())])
TURN = "(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
# Mean share of such neighbours in written strings, and its spread for one pair.
WRITTEN_USUAL, WRITTEN_TURNS = (0.88, 0.5), (0.05, 0.4)


def known_secrets(text: Column) -> Column:
    """Spans of the known forms."""
    value = lambda s: F.regexp_extract(s["value"], ASSIGNMENT, 2)
    assigned = F.filter(match_spans(text, ASSIGNMENT, "assign"), lambda s: F.length(value(s)) >= MIN_VALUE_CHARS)
    return F.concat(assigned, match_spans(text, ACCESS_KEY, "access"), match_spans(text, LONG_HEX, "hex"))


def _tail(z: Column) -> Column:
    """Logarithm of an upper bound of the normal distribution below ``z`` (0
    for z >= 0)."""
    return F.when(z < 0, -z * z / 2 - math.log(2)).otherwise(F.lit(0.0))


def randomness(value: Column) -> Column:
    """(band, p): inferred encoding with length band, and the battery's
    p-value that the string was written."""
    is_hex = value.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    fits = [is_hex, value.rlike("^[A-Z2-7]+$"), F.lit(True)]
    pick = lambda i: F.coalesce(*[F.when(fit, F.lit(e[i])) for fit, e in zip(fits, ENCODINGS)])
    name, symbols, written_match = pick(0), pick(1), pick(2)
    plain = F.when(is_hex, F.lower(value)).otherwise(F.translate(value, "-_", "+/"))
    n = F.length(value).cast("double")
    # The sum of squared counts carries the chi-squared statistic.
    squares = F.aggregate(F.split(symbols, ""), F.lit(0.0), lambda total, s: total + F.pow(
        F.length(plain) - F.length(F.replace(plain, s, F.lit(""))), F.lit(2.0)))
    expected = n + n * (n - 1) * written_match
    spread = F.sqrt(2 * n * (n - 1) * written_match * (1 - written_match))
    even = _tail((squares - expected) / spread)
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / (n - 1)
    runs = _tail((WRITTEN_TURNS[0] - share(TURN)) * F.sqrt(n - 1) / WRITTEN_TURNS[1])
    serial = _tail((share(USUAL_PAIR) - WRITTEN_USUAL[0]) * F.sqrt(n - 1) / WRITTEN_USUAL[1])
    band = F.concat_ws("/", name, F.least(F.floor(F.log2(n / 20)), F.lit(4)).cast("string"))
    # Fisher's method: the chi-squared tail with six degrees of freedom.
    together = let(-(even + runs + serial), lambda x: F.exp(-x) * (1 + x + x * x / 2))
    return F.struct(band.alias("band"), together.alias("p"))


def _step(p: Column) -> Column:
    """Rounded p-value: p <= 10 ** (-step / 10)."""
    return F.least(F.floor(-10 * F.log10(F.greatest(p, F.lit(1e-300)))), F.lit(P_STEPS)).cast("int")


def discovery_steps(candidates: DataFrame, false_alarms: float = FALSE_ALARMS) -> dict[str, int]:
    """Per band the smallest step that is still a discovery. ``candidates``
    has columns band and p; at most ``P_STEPS`` + 1 rows per band return."""
    counts = candidates.groupBy("band", _step(F.col("p")).alias("step")).count()
    by_band = Window.partitionBy("band")
    ranked = counts.select("band", "step", F.sum("count").over(by_band).alias("all"),
                           F.sum("count").over(by_band.orderBy(F.desc("step"))).alias("found"))
    good = F.pow(F.lit(10.0), -F.col("step") / 10) <= false_alarms * F.col("found") / F.col("all")
    return {row.band: row.step for row in ranked.where(good).groupBy("band").agg(F.min("step").alias("step")).collect()}


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the secrets of each row: known, spans (known and random)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    tested = F.transform(match_spans(whole, CANDIDATE, "random"),
                         lambda s: F.struct(s.alias("span"), randomness(s["value"]).alias("test")))
    found = stored(docs.select(F.col(key).alias("key"), known_secrets(whole).alias("known"), tested.alias("tested")),
                   "secret_candidates")
    steps = discovery_steps(found.select(F.explode("tested.test").alias("t")).select("t.*"))
    limit = F.create_map(*[F.lit(x) for item in steps.items() for x in item]) if steps else F.lit(None).cast("map<string,int>")
    passed = F.filter("tested", lambda t: F.coalesce(_step(t["test"]["p"]) >= limit[t["test"]["band"]], F.lit(False)))["span"]
    apart = F.filter(passed, lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return found.select(F.col("key").alias(key), in_order(F.col("known"), KINDS).alias("known"),
                        in_order(F.concat("known", apart), KINDS).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the known forms, and
    all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[count_kind(F.col("known"), k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(written(F.col("known")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
