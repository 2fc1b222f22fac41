"""Quality rules: clean a document line by line, then judge what is left.

Lines that fail a rule are removed: broken punctuation, navigation, runs of entries, boilerplate.  A document that
loses too much of its text to them is rejected, as is one that is very short or mostly repeats
itself.  Everything is column expressions, so it runs inside Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAPS = r"[\x20\x09-\x0D]+"

#: Phrases of cookie notices, legal footers and placeholders, in lower case.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "click here to", "cookie policy", "enable javascript",
    "javascript is disabled", "lorem ipsum", "privacy policy", "subscribe to our newsletter", "terms of service",
    "terms of use", "we use cookies",
)


def _words(text: Column) -> Column:
    """The words of a text; none for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when((trimmed == "") | trimmed.isNull(), F.array().cast("array<string>")).otherwise(F.split(trimmed, GAPS))


#: Piled-up marks at the end of a word, or a lone menu separator.
MARKS = r"[#*$%&!?]{2,}(?=\s|$)|(?<!\S)[|>»›•·](?=\s|$)"


#: Where a text parts into lines, each with the blank lines after it.
LINE_END = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\x20\x09-\x0D])"
#: A row of a Markdown table.
TABLE_ROW = r"^\s*\|.*\|\s*$"
#: Small words that tie sentences together.  Verses and ingredients hold them, entries seldom do.
SMALL_WORDS = (
    "a", "an", "and", "for", "from", "he", "her", "his", "i", "is", "it", "my", "of", "she", "that", "the", "they", "to", "was", "we", "with", "you",
    "con", "de", "el", "en", "la", "las", "los", "que", "se", "un", "una", "y",
    "au", "des", "dans", "du", "et", "le", "les", "une",
    "das", "dem", "den", "der", "die", "ein", "eine", "ich", "ist", "mit", "und", "von",
)
#: Signs that a line is no entry: a small first letter, a mark that ends or parts a sentence, an amount in
#: front, code, or long words of a script without blanks.
NO_ENTRY = (
    r"^\s*\p{Ll}|[.!?:;,…؟۔؛،।][\"'”’»)]*(?=\s|$)|[。！？，、：；]|^\s*(?:[-*+•]\s+)?\d|[=(){}\[\]<>\\]"
    r"|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{12}"
)
#: Three lines in a row of four words at most are a menu, six of twelve words at most a list of headlines.
MENU, HEADLINES = (4, 3), (12, 6)


def _within_run(letters: str, length: int) -> str:
    """A pattern for each of ``letters`` that stands in a run of at least ``length``."""
    return "|".join(f"(?<=[{letters}]{{{n}}})[{letters}](?=[{letters}]{{{length - 1 - n}}})" for n in range(length))


def line_fails(line: Column) -> Column:
    """Whether a line should go by itself: a tenth of its words (three at least) end in piled-up marks or
    are menu separators outside a table, or it is a short line with a boilerplate phrase."""
    marks = F.regexp_count(line, F.lit(MARKS))
    words = F.regexp_count(F.rtrim(line, F.lit("\n")), F.lit(GAPS)) + 1
    # Short lines only: an article may well discuss cookies.
    phrase = (F.length(line) <= 250) & F.lower(line).rlike("|".join(BOILERPLATE))
    return ((marks >= 3) & (10 * marks >= words) & ~line.rlike(TABLE_ROW)) | phrase


def entries(lines: Column) -> Column:
    """For each line ``y`` if it is an entry in a menu or a list of headlines: short, without small words or
    sentence marks, among others like it, and before or after all other text.  Lists inside the text stay."""
    def kind(line: Column) -> Column:
        gaps = F.regexp_count(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")), F.lit(GAPS))
        # The length tells most lines of prose without a search.
        return F.when((F.length(line) > 150) | line.rlike(NO_ENTRY) | line.rlike(TABLE_ROW) | (gaps >= HEADLINES[0])
                      | F.lower(line).rlike(rf"(?<!\S)(?:{'|'.join(SMALL_WORDS)})(?!\S)"), "-").when(gaps < MENU[0], "m").otherwise("h")

    kinds = F.array_join(F.transform(lines, kind), "")
    runs = F.regexp_replace(kinds, f"{_within_run('m', MENU[1])}|{_within_run('mh', HEADLINES[1])}", "x")
    # Only entries that follow the text's first line, or its last one backwards, without a gap are outside it.
    outer = F.regexp_replace(F.reverse(F.regexp_replace(runs, r"\Gx", "y")), r"\Gx", "y")
    return F.split(F.reverse(outer), "")


def quality_rules(
    docs: DataFrame, min_words: int = 50, max_repeated: int = 50, max_lost: int = 50
) -> DataFrame:
    """``docs`` with the measures and the verdict of the quality rules.

    ``docs`` needs ``text``; columns of these names are replaced:

    * ``n_words``, ``word_chars`` (their code points), ``n_symbols`` (of ``#*$%&|<>``)
    * ``n_dup_lines``: lines with a word that equal an earlier one
    * ``n_repeat_words``: words inside three-word windows that occur more than once in the text
    * ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` percent repeated
    * ``cleaned``: the text without the lines that fail; equal to the text if none does
    * ``kept``: not ``base_failed``, and at most ``max_lost`` percent of the characters removed

    A null text counts as empty and is rejected; its ``cleaned`` stays null.
    """
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.withColumns({"_words": _words(F.col("text")), "_lines": lines})
    # A window's hash takes in all three words in order.
    hashes = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    measured = measured.withColumn("_hashes", hashes)
    # Most texts repeat no window; in the others, windows sorted by hash stand beside their repeats.
    windows = F.when(
        F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
        F.sort_array(F.transform("_hashes", lambda value, i: F.struct(value.alias("hash"), i.alias("at")))),
    )
    measured = measured.withColumn("_windows", F.coalesce(windows, F.array().cast("array<struct<hash:long,at:int>>")))
    repeated = F.filter(
        F.transform("_windows", lambda window, i: F.when(
            (window["hash"] == F.get("_windows", i - 1)["hash"]) | (window["hash"] == F.get("_windows", i + 1)["hash"]), window["at"]
        )),
        lambda at: at.isNotNull(),
    )
    measured = measured.withColumn("_repeated", F.sort_array(repeated))
    # Each repeated window adds the words that the one before it does not cover.
    covered = F.aggregate(
        F.transform("_repeated", lambda at, i: F.least(F.lit(3), at - F.coalesce(F.get("_repeated", i - 1), F.lit(-3)))),
        F.lit(0), lambda total, words: total + words,
    )
    text_chars = F.length(F.coalesce("text", F.lit("")))
    parts = F.split("text", LINE_END)
    # Joining skips nulls.
    cleaned = F.array_join(F.zip_with(parts, entries(parts), lambda line, entry: F.when((entry != "y") & ~line_fails(line), line)), "\n")
    measured = measured.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": covered.cast("long"),
        "cleaned": cleaned,
    })
    measured = measured.withColumn("n_symbols", F.coalesce("n_symbols", F.lit(0).cast("long"))).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    )
    lost = 100 * (text_chars - F.length(F.coalesce("cleaned", F.lit(""))))
    return measured.withColumn("kept", ~F.col("base_failed") & (lost <= max_lost * text_chars)).drop(
        "_words", "_lines", "_hashes", "_windows", "_repeated"
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """The measures and verdict of every document."""
    return quality_rules(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass the quality rules, with the failing lines removed from their texts."""
    judged = quality_rules(docs.select(F.struct("*").alias("_row"), "text"))
    # A filter on a generated column stays above the rules; else the optimizer would copy all of them into it.
    verdict = F.inline(F.array(F.struct(F.col("kept").alias("_kept"), F.col("cleaned").alias("_cleaned"))))
    kept = judged.select("_row", verdict).filter("_kept")
    columns = {"text": F.col("_cleaned")} | ({"n_chars": F.length("_cleaned").cast("long")} if "n_chars" in docs.columns else {})
    return kept.select(*[columns.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])
