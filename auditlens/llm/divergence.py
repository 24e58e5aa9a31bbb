"""Quality rules: counts of a text's make-up, and its distance from its language's references.

A document is described by two histograms: how its characters fall into
classes, and how often it uses each common word of a few languages.  The
reference of a language is the mean histogram of its documents that pass the
base rules.  A document whose Jensen-Shannon distance from the nearest
reference is too large is rejected, if it is long enough for its histogram
to mean something.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.frames import whole_text
from auditlens.session import cut_lineage

# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with",
    "de", "la", "le", "et", "les", "des", "un", "une", "du", "que",
    "der", "die", "und", "den", "von", "das", "mit", "sich", "ist", "nicht",
    "el", "en", "los", "se", "del", "las", "por", "con", "para", "es",
)
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_HASH = "xxhash64"
SENT_LANGUAGES = 1000  # references of up to so many languages go to every task; more are joined by a shuffle


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many ``words`` lie in a 3-word window found twice or more.

    A window becomes one number: its hash, with the lowest bits (as many as
    the number of words needs) replaced by its place.  Sorting these numbers
    brings equal windows together, and each of a neighbouring pair covers
    three places.

    Windows of different words may share a shortened hash, in very long texts
    above all, so the words of each pair are compared.  Where they differ,
    equal windows may have been parted, and all windows with that hash are
    sorted again by their words.
    """
    place = "(shiftleft(1L, bits) - 1)"
    windows = (
        "sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> shiftleft(shiftright("
        f"{WINDOW_HASH}(w, words[i + 1], words[i + 2]), bits), bits) | i))"
    )
    pairs = (
        "array_remove(zip_with(windows, slice(windows, 2, size(windows)), (x, y) -> IF(shiftright(x ^ y, bits) = 0,"
        f" shiftleft(x & {place}, 32) | (y & {place}), -1L)), -1L)"
    )
    first, second = "shiftright(p, 32)", "(p & 4294967295)"
    equal = " AND ".join(f"words[{first} + {k}] = words[{second} + {k}]" for k in range(3))
    mixed = (
        f"array_distinct(transform(filter(pairs, p -> NOT ({equal})), p -> shiftright("
        f"{WINDOW_HASH}(words[{first}], words[{first} + 1], words[{first} + 2]), bits)))"
    )
    by_words = (
        "sort_array(transform(filter(windows, x -> array_contains(mixed, shiftright(x, bits))), x -> struct("
        + ", ".join(f"words[(x & {place}) + {k}] AS w{k}" for k in range(3)) + f", x & {place} AS at)))"
    )
    parted = (
        f"flatten(transform(array({by_words}), s -> array_remove(zip_with(s, slice(s, 2, size(s)), (x, y) ->"
        " IF(x.w0 = y.w0 AND x.w1 = y.w1 AND x.w2 = y.w2, shiftleft(x.at, 32) | y.at, -1L)), -1L)))"
    )
    repeats = f"IF(size(mixed) = 0, pairs, concat(filter(pairs, p -> {equal}), {parted}))"
    covered = ", ".join(f"{at} + {k}" for at in (first, second) for k in range(3))
    return (
        rows.withColumn("bits", F.expr("length(bin(size(words)))"))
        .withColumn("windows", F.expr(windows))
        .withColumn("pairs", F.expr(pairs))
        .withColumn("mixed", F.expr(mixed))
        .withColumn("n_repeat_words", F.expr(f"size(array_distinct(flatten(transform({repeats}, p -> array({covered})))))"))
        .drop("bits", "windows", "pairs", "mixed")
    )


def text_measures(docs: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Base counts of each whole text, with ``classes`` and ``common``: its two histograms as counts.

    ``classes`` counts capitals, other letters, digits, white space, symbols
    and other characters; ``common`` counts each of ``COMMON_WORDS`` as
    written there, and then all other words.
    """
    rows = _with_repeated_words(
        docs.select(
            F.col(id_column).alias("doc_id"), F.col(language).cast("string").alias("language"), whole_text(text).alias("text")
        ).withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    )

    def kept(characters: str) -> Column:
        return F.length(F.regexp_replace("text", f"[^{characters}]+", ""))

    counted = rows.select(
        "doc_id", "language", "n_repeat_words",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        kept(SYMBOLS).alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length("text").alias("n_chars"), kept(r"\p{Lu}").alias("capitals"), kept(r"\p{L}").alias("letters"), kept("0-9").alias("digits"),
        F.filter("words", lambda word: word.isin(*COMMON_WORDS)).alias("common"),
    ).withColumn("known", F.size("common")).withColumn("common", F.concat(F.lit(" "), F.array_join("common", "  "), F.lit(" ")))

    def occurrences(word: str) -> Column:
        # Each word stands between two blanks of its own.
        without = F.replace("common", F.lit(f" {word} "), F.lit(""))
        return ((F.octet_length("common") - F.octet_length(without)) / (len(word) + 2)).cast("int")

    others = F.col("word_chars") - F.col("letters") - F.col("digits") - F.col("n_symbols")
    return counted.select(
        "doc_id", "language",
        *[F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols")],
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("long"),
        F.array(
            "capitals", F.col("letters") - F.col("capitals"), "digits", F.col("n_chars") - F.col("word_chars"), "n_symbols", others
        ).alias("classes"),
        F.array(
            *map(occurrences, COMMON_WORDS), F.col("n_words") - F.col("known")
        ).alias("common"),
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _shares(histogram: str) -> str:
    return f"transform({histogram}, n -> n / aggregate({histogram}, 0, (a, b) -> a + b))"


def _distance(p: str, q: str) -> str:
    """SQL: Jensen-Shannon distance of two arrays of shares, from 0 (equal) to 1 (nothing in common)."""
    half = "IF({0} > 0, {0} * log2(2 * {0} / (x + y)), 0D)"
    return f"sqrt(greatest(0D, aggregate(zip_with({p}, {q}, (x, y) -> ({half.format('x')} + {half.format('y')}) / 2), 0D, (a, b) -> a + b)))"


def language_references(measures: DataFrame) -> DataFrame:
    """Per language, the mean shares over its documents that pass the base rules.

    The reference of null serves documents without a language, and languages
    none of whose documents pass; it is the mean over all passing documents.
    """
    passing = measures.where(~F.col("base_failed")).select(
        F.explode(F.array_distinct(F.array("language", F.lit(None).cast("string")))).alias("language"),
        F.expr(_shares("classes")).alias("classes"), F.expr(_shares("common")).alias("common"),
    )
    means = [
        F.array(*[F.avg(F.col(column)[k]) for k in range(size)]).alias(f"mean_{column}")
        for column, size in (("classes", 6), ("common", len(COMMON_WORDS) + 1))
    ]
    return cut_lineage(passing.groupBy("language").agg(*means))


def quality_by_divergence(docs: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang",
                          max_distance: float = 0.37, min_words: int = 100) -> DataFrame:
    """Per document: the base counts, whether they fail, the distance from its language, and the verdict.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, distance, kept``.  ``distance`` is the larger
    of the Jensen-Shannon distances of the two histograms; it decides for
    texts of ``min_words`` words or more, and shorter ones are judged by the
    base rules alone.  A null or empty text has no words and fails them.
    Repeated rows and null ids are judged row by row; an empty table gives no
    rows; other columns are ignored.
    """
    measures = cut_lineage(text_measures(docs, id_column, text, language))
    references = language_references(measures)
    overall = references.where("language IS NULL").select(
        F.col("mean_classes").alias("all_classes"), F.col("mean_common").alias("all_common")
    ).first() or (None, None)
    by_language = references.where("language IS NOT NULL")
    if by_language.count() <= SENT_LANGUAGES:
        by_language = F.broadcast(by_language)
    shares = measures.join(by_language, "language", "left").select(
        "*", F.coalesce("mean_classes", F.lit(overall[0]).cast("array<double>")).alias("reference_classes"),
        F.coalesce("mean_common", F.lit(overall[1]).cast("array<double>")).alias("reference_common"),
        F.when(F.col("n_words") > 0, F.expr(_shares("classes"))).alias("own_classes"),
        F.when(F.col("n_words") > 0, F.expr(_shares("common"))).alias("own_common"),
    )
    distance = F.greatest(
        F.expr(_distance("own_classes", "reference_classes")), F.expr(_distance("own_common", "reference_common"))
    )
    far = (F.col("n_words") >= min_words) & F.coalesce(F.col("distance") > max_distance, F.lit(False))
    return shares.withColumn("distance", distance).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "distance", (~F.col("base_failed") & ~far).alias("kept"),
    )
