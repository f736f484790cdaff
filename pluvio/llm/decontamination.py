"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names (runs of capitalised words) and units turn into
typed placeholders. Windows of template words are joined by their hashes. Where enough
windows of a question lie in a document nearly in line, what the placeholders stand for
is compared: the same value of the question must stand for one value of the document
throughout. Only then is it the same question with other parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.sources.staging import bounded, staged

WORD = r"[0-9]+(?:[.,][0-9]+)*|\p{L}+"
CAPITALISED = r"\p{Ll}*+\p{Lu}\p{L}*"
NAMED_WORD = rf"{CAPITALISED}(?:\s+{CAPITALISED})*|{WORD}"  # a run of names is one word
NUMBER, NAME, UNIT = "#", "@", "%"
WINDOWS = "array<struct<size: int, at: int, window: bigint>>"
# Units of measure, money and time, as they stand after numbers.
UNITS = ("km", "cm", "mm", "kg", "mg", "lb", "lbs", "oz", "ml", "mph", "kmh", "km2", "usd", "eur", "gbp", "cents", "dollar",
         "dollars", "euro", "euros", "pound", "pounds", "percent", "meter", "meters", "metre", "metres", "kilometers",
         "kilometres", "mile", "miles", "feet", "inch", "inches", "gram", "grams", "kilograms", "liter", "liters", "litre",
         "litres", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month",
         "months", "year", "years")


def template_word(word: Column) -> Column:
    """A word as it stands in a template."""
    return (
        F.when(word < ":", F.lit(NUMBER))  # digits come before the colon, letters after it
        .when(F.lower(word) != word, F.lit(NAME))
        .when(word.isin(*UNITS), F.lit(UNIT))
        .otherwise(word)
    )


def named_words(text: str) -> Column:
    """The words of a text; a run of names is one."""
    return F.regexp_extract_all(text, F.lit(NAMED_WORD), F.lit(0))


def template_windows(texts: DataFrame, sizes: list[int], *kept: str) -> DataFrame:
    """``kept, size, at, window``: a row for the hash of each template window of ``words``, for windows of every size."""
    templates = texts.select(*kept, F.transform("words", template_word).alias("template"))

    def windows(size: int) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size("template") - (size - 1)), lambda i: F.struct(
            F.lit(size).alias("size"), (i - 1).alias("at"), F.xxhash64(F.slice("template", i, size)).alias("window")))
        return F.when(F.size("template") >= size, hashes).otherwise(F.array().cast(WINDOWS))

    return templates.select(*kept, F.inline(F.concat(*[windows(size) for size in sizes])))


def window_words_of(at: Column, size: Column) -> list[Column]:
    """How many single words of ``words`` stand before a window, which may follow runs of names, and its own words."""
    before = F.aggregate(F.slice("word_counts", F.lit(1), at), F.lit(0), lambda total, n: total + n)
    own = F.transform(F.slice("words", at + 1, size), lambda w: F.regexp_replace(w, r"\s+", " "))
    return [before, own]


def with_word_counts(texts: DataFrame) -> DataFrame:
    """``texts`` with the number of single words in each of its ``words``."""
    return texts.withColumn("word_counts", F.transform("words", lambda w: F.size(F.regexp_extract_all(w, F.lit(WORD), F.lit(0)))))


def matching_windows(docs: DataFrame, hashes: DataFrame, sizes: list[int], id_col: str, text_col: str) -> DataFrame:
    """``id, at, window, size, words``: the windows of documents whose hashes are among ``hashes``.

    All windows are compared as bare hashes. Only documents in which some were found are
    read again, for the words of these; so memory and time follow the length of a text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    every = template_windows(texts.select("id", "text_key", named_words("text").alias("words")), sizes, "id", "text_key")
    hits = staged(every.join(hashes, ["window", "size"], "left_semi").distinct(), "benchmark-hits")
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    by_text = hits.groupBy(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(
        F.collect_list(F.struct("window", "size", "at")).alias("hits"))
    hit_texts = staged(by_text.select("hit_id", "hit_key"), "benchmark-texts")
    worded = texts.join(bounded(hit_texts), same, "left_semi").join(by_text, same).select(
        "id", "hits", named_words("text").alias("words"))

    def told(hit: Column) -> Column:
        before, own = window_words_of(hit["at"], hit["size"])
        return F.struct(before.alias("at"), hit["window"].alias("window"), hit["size"].alias("size"), own.alias("words"))

    return with_word_counts(worded).select("id", F.inline(F.transform("hits", told))).distinct()


def replaced(slot: Column, at_edge: Column) -> Column:
    """What stands for what: word by word in runs of names of one length, else the whole run.

    At the edge of a question, nobody can tell where a longer run begins or ends.
    """
    ours, theirs = F.split(slot["item_words"], " "), F.split(slot["words"], " ")
    pairs = F.zip_with(ours, theirs, lambda a, b: F.struct(a.alias("item_words"), b.alias("words")))
    whole = F.array(F.struct(slot["item_words"].alias("item_words"), slot["words"].alias("words")))
    return F.when(F.size(ours) == F.size(theirs), pairs).when(~at_edge, whole).otherwise(F.slice(whole, 1, 0))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text", window_words: int = 8,
                           min_coverage: float = 0.5) -> DataFrame:
    """``id_col, item_col, at_word, coverage, verbatim``: a row for each question found in a document.

    A question counts if at least ``min_coverage`` of its windows lie in the document at
    nearly the same distance from each other, so words may be added or left out between
    them, and its placeholders are replaced consistently. A question shorter than a window
    is one window of its own length; if most of it are placeholders, it counts only word for
    word. ``at_word`` is where it starts, ``verbatim`` says that
    nothing was replaced. A question that occurs several times in a document has a row for
    each. Null texts, and texts without words, match nothing. Repeated questions and
    documents count once.

    The hashes of the questions are written first, so Spark knows their size and
    broadcasts them while they are small; the documents are then not shuffled at all.
    """
    questions = benchmark.select(F.col(item_col).alias("item"), named_words(item_text_col).alias("words"))
    lengths = questions.select(F.size("words").alias("n"))
    short = [r["n"] for r in lengths.where(F.col("n").between(1, window_words - 1)).distinct().collect()]
    sizes = [window_words, *short]
    item_at, item_words = window_words_of(F.col("at"), F.col("size"))
    known = staged(
        template_windows(with_word_counts(questions), sizes, "item", "words", "word_counts")
        .where((F.col("size") == window_words) | (F.col("size") == F.size("words")))
        .select("item", item_at.alias("item_at"), "window", "size",
                F.sequence("at", F.col("at") + F.col("size") - 1).alias("item_places"), item_words.alias("item_words"))
        .distinct(), "benchmark-windows")
    hashes = staged(known.select("window", "size").distinct().coalesce(1), "benchmark-hashes")
    found = staged(matching_windows(docs, hashes, sizes, id_col, text_col), "benchmark-matches")
    windows = known.groupBy("item").agg(F.countDistinct("item_at").alias("windows"))
    # A name at either end of a question may have run together with one beside it.
    opening = F.element_at("item_places", 1) == 0
    closing = F.element_at("item_places", -1) == F.col("windows") + F.col("size") - 2
    led = opening & F.endswith(F.element_at("words", 1), F.concat(F.lit(" "), F.element_at("item_words", 1)))
    followed = closing & F.startswith(F.element_at("words", -1), F.concat(F.element_at("item_words", -1), F.lit(" ")))
    extra = F.size(F.split(F.element_at("words", 1), " ")) - F.size(F.split(F.element_at("item_words", 1), " "))
    own = F.zip_with("words", F.sequence(F.lit(1), F.col("size")), lambda w, i: F.when(
        (led & (i == 1)) | (followed & (i == F.col("size"))), F.element_at("item_words", i)).otherwise(w))
    lined_up = (
        found.join(known, ["window", "size"]).join(windows, "item")
        .withColumn("from", F.col("at") - F.col("item_at") + F.when(led, extra).otherwise(0))
        .withColumn("words", own).withColumn("opening", opening).withColumn("closing", closing)
    )
    slots = F.filter(F.arrays_zip("item_words", "words"), lambda s: template_word(s["item_words"]).isin(NUMBER, NAME, UNIT))
    telling = (F.col("size") == window_words) | (F.size(slots) * 2 <= F.col("size")) | (F.col("item_words") == F.col("words"))
    # Neighbouring distances are one place; of a window that fits at several, the distance that most windows share counts.
    by_distance = Window.partitionBy("id", "item").orderBy("from")
    apart = F.col("from") - F.lag("from").over(by_distance) > F.least(F.lit(window_words), F.col("windows") / 2)
    place = ["id", "item", "place"]
    best = Window.partitionBy(*place, "item_at").orderBy(F.desc("in_line"), "from")
    placed = (
        lined_up.where(telling).withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("place", F.sum("apart").over(by_distance))
        .withColumn("in_line", F.count(F.lit(1)).over(Window.partitionBy("id", "item", "from")))
        .withColumn("rank", F.row_number().over(best)).where("rank = 1")
    )
    # So many windows an unbroken stretch of as many words would have: a word put in between breaks windows, but hides no words.
    met = F.size(F.array_distinct(F.flatten(F.collect_list("item_places")))) - F.first("size") + 1
    covered = placed.groupBy(*place).agg(
        (met / F.first("windows")).alias("coverage"), F.min_by("from", "item_at").alias("at_word"),
        (F.bool_and(F.col("item_words") == F.col("words")) & (F.min("from") == F.max("from"))).alias("verbatim"))
    pairs = F.zip_with("item_words", "words", lambda a, b: F.struct(a.alias("item_words"), b.alias("words")))
    told = F.transform(pairs, lambda s, i: F.when(template_word(s["item_words"]).isin(NUMBER, NAME, UNIT), replaced(
        s, (F.col("opening") & (i == 0)) | (F.col("closing") & (i == F.col("size") - 1)))))
    values = placed.select(*place, F.explode(F.flatten(F.filter(told, F.isnotnull))).alias("slot")).groupBy(
        *place, "slot.item_words").agg(F.min("slot.words").alias("low"), F.max("slot.words").alias("high"))
    torn = values.where("low != high").select(*place).distinct()
    return (
        covered.where(F.col("coverage") >= min_coverage).join(torn, place, "left_anti")
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "at_word", "coverage", "verbatim")
    )
