"""Clean documents line by line, then reject those that lose too much of their text.

Only built-in column functions, one row at a time: no shuffle and no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
GAP = r"[ \t\n\x0B\f\r]+"
SYMBOLS = r"[#*$%&|<>]"
SEPARATORS = r"[|»›•·→]"
# Symbols that no number or name explains, as "$3", "5%", "#1" and "AT&T" do.
DECORATION = r"(?<!\d)(?:[#*$%|<>](?!\d)|&(?! ?[\p{L}\d]))"
# What legal notices, cookie banners and log-in prompts say, by language.
NOTICES = {
    "en": r"all rights reserved|copyright \d|licensed under|released under the|terms of (use|service)|privacy policy|cookies?|enable javascript|subscribe to|sign (in|up)|log ?in",
    "de": r"alle rechte vorbehalten|lizenziert unter|nutzungsbedingungen|datenschutz(erklärung|richtlinie|hinweise?)|impressum|newsletter abonnieren|jetzt (anmelden|registrieren)|javascript aktivieren",
    "es": r"todos los derechos reservados|bajo (la )?licencia|(términos|condiciones) de (uso|servicio)|política de privacidad|aviso legal|suscríbete a|inicia(r)? sesión|activa(r)? javascript",
    "fr": r"tous droits réservés|sous licence|conditions (générales )?d['’]utilisation|politique de confidentialité|mentions légales|abonnez-vous|connectez-vous|activer javascript",
}
NOTICE = rf"(?iu)\b({'|'.join(NOTICES.values())})\b"
# Notice phrases make up at least one part in so many of a notice's characters.
NOTICE_PART = 6
SENTENCE_END = r"""[.!?…:;"'”’)\]。！？]\s*$"""


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The text's words; an empty array for a text without any."""
    trimmed = F.trim(text, F.lit(SPACE))
    return F.when(trimmed != "", F.split(trimmed, GAP)).otherwise(F.array().cast("array<string>"))


def _repeat_positions(ordered: Column) -> Column:
    """Places of the windows that equal a neighbour in an array sorted by (window, place)."""
    return F.filter(
        F.transform(
            ordered,
            lambda x, i: F.when((F.get(ordered, i - 1)["window"] == x["window"]) | (F.get(ordered, i + 1)["window"] == x["window"]), x["place"]),
        ),
        lambda place: place.isNotNull(),
    )


def text_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of each whole text: ``id``, ``text``, then

    n_words; word_chars, the characters in them; n_symbols; n_dup_lines, lines with a word that equal
    an earlier line; n_repeat_words, words inside three-word windows that the text has twice or more
    (windows are compared by 64-bit hashes).  All are 0 for a null or empty text.
    """
    out = docs.select(F.col(id_column).alias("id"), _text(text_column).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(SPACE)) != "")
    out = out.select("*", words_of(F.col("text")).alias("words"), lines.alias("lines"))
    windows = F.when(F.size("words") >= 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    out = out.select("*", windows.alias("windows"))
    # Most texts repeat no window, and need no more than the count of distinct ones.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    ordered = F.when(repeats, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("place")))))
    out = out.select("*", ordered.alias("ordered")).select("*", F.when(F.col("ordered").isNotNull(), _repeat_positions(F.col("ordered"))).alias("places"))
    inside = F.concat("places", F.transform("places", lambda p: p + 1), F.transform("places", lambda p: p + 2))
    return out.select(
        "id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(F.array_distinct(inside)), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def line_fails(line: Column) -> Column:
    """Whether a line is decoration, shouting, navigation or a legal notice rather than prose."""
    letters = F.length(F.regexp_replace(line, r"[^\p{L}]+", ""))
    capitals = F.length(F.regexp_replace(line, r"[^\p{Lu}]+", ""))
    words = F.regexp_count(line, F.lit(r"[^ \t\n\x0B\f\r]+"))
    punctuation = (F.regexp_count(line, F.lit(DECORATION)) * 5 > words) | ((letters >= 10) & (capitals * 2 > letters))
    navigation = (F.regexp_count(line, F.lit(SEPARATORS)) >= 2) | ((words < 4) & ~line.rlike(SENTENCE_END))
    # Prose may mention cookies; a notice has little else to say.
    notice = line.rlike(NOTICE) & ((F.length(line) - F.length(F.regexp_replace(line, NOTICE, ""))) * NOTICE_PART >= F.length(F.trim(line, F.lit(SPACE))))
    return (words > 0) & (punctuation | navigation | notice)


def clean_lines(text: Column) -> Column:
    """The text without its failing lines; empty lines stay."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~line_fails(line)), "\n")


def judge_quality(docs: DataFrame, max_lost_percent: int = 50, min_words: int = 50, max_repeat_percent: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures, cleaned text and verdict of each document.

    Returns ``id_column``, the measures of ``text_measures``, base_failed, lost_chars, kept and
    clean_text.  ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them repeated.  ``kept``: not so, and at most ``max_lost_percent`` of
    the text's characters stood in failing lines.  Null and empty texts fail.  Repeated rows stay,
    a null id stays null, other columns are ignored, and an empty table gives no rows.
    """
    out = text_measures(docs, id_column, text_column).select("*", clean_lines(F.col("text")).alias("clean_text"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    size = F.length("text")
    out = out.select("*", failed.alias("base_failed"), (size - F.length("clean_text")).cast("long").alias("lost_chars"), size.alias("size"))
    kept = ~F.col("base_failed") & (100 * F.col("lost_chars") <= max_lost_percent * F.col("size"))
    return out.select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost_chars", kept.alias("kept"), "clean_text")
