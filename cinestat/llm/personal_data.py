"""Personal data, and the words that give it away.

E-mail and IP addresses, payment cards and phone numbers are the protected
entities. Hiding them is not enough where the words around them occur with
hardly anyone else, so the corpus is used to tell how much a word discloses.
With p(entity | word) as the share of the word's texts that have the entity, a
word discloses an entity when

* at most ``MAX_BITS_LEFT`` bits are left to guess: -log2 p(entity | word);
* it tells at least ``MIN_BITS_TOLD`` bits: log2 p(entity | word) / p(entity),
  so words do not disclose an address that most texts have anyway;
* it is in at least ``MIN_TIE`` of the entity's texts, so the rare words of one
  page do not disclose an address that stands on every page of a site.

Every word of a text with an entity is scored, also when either occurs in that
text alone. Since few texts prove little, each word counts as if it had been in
some more texts without the entity: ``UNSEEN_NAME`` for words never written small
beside an entity, as names are, and ``UNSEEN_WORD`` for others, so a rare word of
the language is not taken for a name. Unrelated texts change nothing, unless the
entity is in more than a quarter of all texts. Disclosing words become spans in
every text that has a protected entity.
``sanitise`` replaces entities by their kind and removes such words.

Positions count code points, ends are exclusive. Null texts count as empty.
Every row is judged on its own text; repeated texts count once as evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cinestat.llm.common import read_table, stored
from cinestat.llm.spans import count_kind, in_order, match_spans, written

# Possessive quantifiers and a start at the first character of a run keep the
# time linear on any text; \G lets a match begin where the last one ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone", "term"]

MAX_BITS_LEFT = 1.0          # above 1 the search in ``disclosing_words`` would miss pairs
MIN_BITS_TOLD = 1.0
MIN_TIE = 0.1
UNSEEN_NAME, UNSEEN_WORD = 0.5, 3.0
LETTER = r"[\p{L}\p{M}]"
BETWEEN_WORDS = r"[^\p{L}\p{M}]+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def entities(text: Column) -> Column:
    """Spans of the protected entities."""
    size = lambda s: F.length(_digits(s["value"]))
    addresses = F.filter(match_spans(text, ADDRESS, "ip"), lambda s: F.forall(
        F.split(s["value"], r"\."), lambda part: part.cast("double") <= 255))
    cards = F.filter(match_spans(text, CARD, "card"), lambda s: size(s).between(12, 19) & passes_luhn(_digits(s["value"])))
    phones = F.filter(match_spans(text, PHONE, "phone"), lambda s: size(s).between(9, 15))
    return F.concat(match_spans(text, EMAIL, "email"), addresses, cards, phones)


def words(text: Column) -> Column:
    """The distinct words of a text."""
    return F.filter(F.array_distinct(F.split(text, BETWEEN_WORDS)), lambda word: word != "")


def word_spans(text: Column, forms: Column, known: Column) -> Column:
    """Spans of the words written as in ``forms``, outside of all entities."""
    pattern = F.concat(F.lit(f"(?<!{LETTER})(?:"), F.array_join(forms, "|"), F.lit(f")(?!{LETTER})"))
    return F.filter(match_spans(text, pattern, "term"), lambda w: ~F.exists(
        known, lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))


def same_texts(pairs: DataFrame, item: str, *more: Column) -> DataFrame:
    """Per ``item`` of (digest, item) the number of its texts, and a hash of
    their set: items found in the same texts are alike in everything counted.
    ``more`` are further aggregates to return."""
    texts = F.struct(F.count("*"), F.bit_xor("digest"), F.bit_xor(F.xxhash64(F.lit(1), "digest")))
    return pairs.groupBy(item).agg(F.count("*").alias(f"of_{item}"), F.xxhash64(texts).alias(f"{item}_set"), *more)


def disclosing_words(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Per text with entities (digest) the words above the disclosure
    threshold, as written there. ``texts`` has every text once; ``found`` has
    the digest of every text, and the text and known entities of those that
    have any.

    Words found in the same texts are scored as one, and so are entities. An
    entity that a word discloses is in more than half of the word's texts, and
    so in one of that half of them with the fewest entities: only there are
    words and entities paired. A directory of many people thus adds a row per
    person, not one per name and address.
    """
    total = found.agg(F.count_distinct("digest")).first()[0]
    held = found.where(F.col("text").isNotNull())
    entity = held.select("digest", F.explode("known.value").alias("entity")).distinct()
    entity_sets = stored(entity.join(same_texts(entity, "entity"), "entity")
                         .select("digest", "entity_set", "of_entity").distinct(), "entity_sets")
    crowd = entity_sets.groupBy("digest").agg(F.floor(F.log2(F.count("*"))).alias("crowd"))

    # Of the entities only e-mail addresses have letters.
    outside = F.regexp_replace("text", EMAIL, " ")
    forms = stored(held.select("digest", F.explode(words(outside)).alias("form")).distinct()
                   .withColumn("word", F.lower("form")), "words_near_entities")
    small = (F.col("form") == F.col("word")) & (F.col("form") != F.upper("form"))
    word = forms.groupBy("digest", "word").agg(F.bool_or(small).alias("small"))
    unseen = F.when(F.bool_or("small"), UNSEEN_WORD).otherwise(UNSEEN_NAME).alias("unseen")
    everywhere = (texts.select(F.explode(words(F.lower("text"))).alias("word"))
                  .groupBy("word").agg(F.count("*").alias("texts")))
    needed = F.col("everywhere") * 2.0 ** -MAX_BITS_LEFT
    scored = stored(same_texts(word, "word", unseen).join(everywhere, "word")
                    .withColumn("everywhere", F.col("texts") + F.col("unseen")).where(F.col("of_word") >= needed)
                    .withColumn("word_set", F.xxhash64("word_set", "everywhere")), "scored_words")
    word_sets = stored(word.join(scored, "word").select("digest", "word_set", "of_word", "everywhere").distinct()
                       .join(crowd, "digest"), "word_sets")

    quiet = word_sets.groupBy("word_set").agg(F.median("crowd").alias("usual"))
    likely = (word_sets.join(quiet, "word_set").where(F.col("crowd") <= F.col("usual")).join(entity_sets, "digest")
              .where((F.col("of_entity") >= needed) & (F.col("of_word") >= MIN_TIE * F.col("of_entity")))
              .select("word_set", "entity_set").distinct())
    told = (likely.join(word_sets, "word_set").join(entity_sets, ["digest", "entity_set"])
            .groupBy("word_set", "entity_set", "everywhere", "of_entity").agg(F.count("*").alias("both"))
            .where((F.col("both") >= needed) & (F.col("both") >= MIN_TIE * F.col("of_entity"))
                   & (F.col("both") * total >= 2.0 ** MIN_BITS_TOLD * F.col("everywhere") * F.col("of_entity")))
            .select("word_set").distinct())
    return (forms.join(scored.join(told, "word_set").select("word"), "word")
            .groupBy("digest").agg(F.collect_set("form").alias("told")))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` with the entities of each row and all its spans, words included."""
    whole = F.coalesce(F.col(text), F.lit(""))
    with_spans = docs.select(F.col(key).alias("key"), whole.alias("text"), entities(whole).alias("known"))
    found = stored(with_spans.select("key", "known", F.xxhash64("text").alias("digest"),
                                     F.when(F.size("known") > 0, F.col("text")).alias("text")), "personal_data")
    texts = docs.select(whole.alias("text")).withColumn("digest", F.xxhash64("text")).dropDuplicates(["digest"])
    told = disclosing_words(texts, found)
    none = F.array().cast(found.schema["known"].dataType)
    terms = F.when(F.col("text").isNotNull() & F.col("told").isNotNull(),
                   word_spans(F.col("text"), F.col("told"), F.col("known"))).otherwise(none)
    return found.join(told, "digest", "left").select(
        F.col("key").alias(key), in_order(F.col("known"), KINDS).alias("known"),
        in_order(F.concat("known", terms), KINDS).alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """``text`` with entities generalised to their kind, as in ``[email]``,
    and disclosing words removed. Of overlapping spans the first counts."""
    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        mark = F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        return F.when(s["start"] < state["at"], state).otherwise(F.struct(
            s["end"].alias("at"), F.concat(state["out"], F.array(gap, mark)).alias("out")))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(spans, begin, step, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities of every document by kind, their digest, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[count_kind(F.col("known"), k).alias(f"n_{k}") for k in KINDS[:4]],
                        F.sha2(written(F.col("known")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
