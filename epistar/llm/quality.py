"""Clean documents line by line, then reject those that are repetitive or lose too much text.

All rules are Spark expressions on one row, so documents never leave the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.batches import unused
from epistar.workspace import read_table

SPACE, NO_SPACE = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: A line fails if more than this share of its characters are symbols or doubled marks.
MAX_SYMBOL_SHARE = 0.1
#: Marks of decoration: symbols of code and tables, and runs of exclamation or question marks.
DECORATION = r"[#*$%&|<>{}=~^\\]|[!?]{2,}"
#: Navigation: at least four separators, as in "Home | News | About | Help | Login", and one for every 40 characters.
NAVIGATION = r"[|»›•·]"
MIN_SEPARATORS = 4
MIN_SEPARATOR_SHARE = 1 / 40
#: A word said again at once, as in "the the the"; a line fails if that is a quarter of it.
STUTTER = r"(?<!\S)(\S+)(?: \1(?!\S))+"
MAX_STUTTER_SHARE = 0.25
#: Notices that pages and files repeat whatever their content is; a line fails if such phrases are a tenth of it.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|licensed under|terms (of|and) (use|service|conditions)|privacy policy|cookie (policy|settings)"
    r"|(accept|uses?) cookies|copyright (\(c\)|©|[0-9]{4})|subscribe to our newsletter|click here|sign (in|up) to)\b"
)
MIN_BOILERPLATE_SHARE = 0.1
MIN_KEPT_SHARE = 0.5

#: Sorted (hash, place) pairs whose hash occurs again, as places in order; then the words they cover.
REPEATED_WORDS = """
    CASE WHEN size(array_distinct({runs})) = size({runs}) THEN 0L
    ELSE aggregate(transform(array(
        sort_array(transform({runs}, (h, i) -> struct(h AS h, i AS i)))), s ->
        sort_array(transform(filter(s, (x, k) -> x.h = get(s, k - 1).h OR x.h = get(s, k + 1).h), x -> x.i))),
        0L, (n, d) -> n + aggregate(zip_with(d, slice(d, 2, size(d)), (a, b) -> least(5, b - a)), 0L, (m, x) -> m + x))
    END
"""


def line_fails(line: Column) -> Column:
    """Whether a line is decoration, stuttering, navigation or boilerplate rather than prose."""
    decoration = F.length(line) - F.length(F.regexp_replace(line, DECORATION, ""))
    separators = F.regexp_count(line, F.lit(NAVIGATION))
    boilerplate = F.length(line) - F.length(F.regexp_replace(line, BOILERPLATE, ""))
    return (
        (decoration > MAX_SYMBOL_SHARE * F.length(line))
        | (F.length(line) - F.length(F.regexp_replace(line, STUTTER, "$1")) > MAX_STUTTER_SHARE * F.length(line))
        | ((separators >= MIN_SEPARATORS) & (separators >= MIN_SEPARATOR_SHARE * F.length(line)))
        | ((boilerplate > 0) & (boilerplate >= MIN_BOILERPLATE_SHARE * F.length(line)))
    )


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the measures and the verdict to every document; rows and columns stay.

    Added (replacing columns of these names): n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, clean_text (the lines that pass) and kept. Repetition is counted
    in words of runs of five that occur again. Null texts count as empty; texts under ten words fail.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.split(F.regexp_replace(text, rf"^{SPACE}+|{SPACE}+\z", ""), f"{SPACE}+")
    own, runs, rows = unused(docs.columns, "words", "runs", "rows")
    five = f"transform(sequence(0, size({own}) - 5), i -> xxhash64({own}[i], {own}[i + 1], {own}[i + 2], {own}[i + 3], {own}[i + 4]))"
    chars = F.length(text) - F.regexp_count(text, F.lit(SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NO_SPACE))
    measured = (
        docs.withColumn(own, F.when(text.rlike(NO_SPACE), words).otherwise(F.array().cast("array<string>")))
        .withColumn(runs, F.expr(f"CASE WHEN size({own}) >= 5 THEN {five} ELSE array() END"))
        .withColumn(rows, lines)
    )
    measures = {
        "n_words": F.size(own).cast("long"),
        "word_chars": chars.cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size(rows) - F.size(F.array_distinct(rows))).cast("long"),
        "n_repeat_words": F.expr(REPEATED_WORDS.format(runs=runs)),
        "clean_text": F.array_join(F.filter(F.split(text, "\n"), lambda line: ~line_fails(line)), "\n"),
    }
    # As a generator's output, a measure is computed once, also if a filter on the verdict follows.
    added = F.inline(F.array(F.struct(*(value.alias(name) for name, value in measures.items()))))
    measured = measured.select(*(c for c in docs.columns if c not in (*measures, "base_failed", "kept")), added)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    enough = F.length("clean_text") >= MIN_KEPT_SHARE * F.length(text)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & enough)


def clean_documents(docs: DataFrame) -> DataFrame:
    """Drop rejected documents and remove failed lines from the others; columns stay.

    ``n_chars``, if there, counts the characters of the new text.
    """
    kept = measure_quality(docs).where("kept").withColumn("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the verdict on every document."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return measure_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(*columns)
