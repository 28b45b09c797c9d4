"""Quality rules for documents: a table of thresholds compiled into one Spark projection.

Every measure is a ratio of counts that built-in functions take from the whole
text, so no user function runs and no row moves.  A rule names a measure and
the range it must lie in; `compile_rules` turns any table of rules into one
column with the names of those that a document breaks.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

# Words are separated by space, tab, line feed, vertical tab, form feed and carriage return only.
WORD = r"[^\x20\x09-\x0D]+"
NO_SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8

# Common words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is it that for on as with was at by be this from or are an not have he she they you "
    "der die das und in den von zu ist mit sich des auf für im dem nicht ein eine als auch es an er "
    "de la le les et des en un une du est que qui dans pour au sur par il pas plus "
    "el los las y del que una por con para se su al no es lo"
).split()
# All but the letters that these four languages don't use.
NO_OTHER_LETTERS = r"[\P{L}A-Za-zßàáâäæçèéêëíîïñóôöùúûüÿœªºÀÁÂÄÆÇÈÉÊËÍÎÏÑÓÔÖÙÚÛÜŸŒẞ]+"


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``least`` and ``most``, both included.

    With ``applies_to`` the rule is only for documents whose measure of that
    name is at most ``applies_up_to``.
    """

    name: str
    measure: str
    least: float = float("-inf")
    most: float = float("inf")
    applies_to: str | None = None
    applies_up_to: float = 0.0


BASE_RULES = (
    Rule("few_words", "n_words", least=20),
    Rule("repeated_passages", "repeated_word_ratio", most=0.30),
)
RULES = (
    Rule("word_length", "chars_per_word", least=2.0, most=15.0),
    Rule("symbols", "symbols_per_word", most=0.10),
    # Texts that are written with other letters are in a language without a list here.
    Rule("stop_words", "stop_word_ratio", least=0.03, applies_to="other_letter_ratio", applies_up_to=0.01),
    Rule("repeated_lines", "repeated_line_ratio", most=0.40),
)


def _window_hashes(words: Column) -> Column:
    """A hash of each run of WINDOW words, by position of its first word."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    return F.when(F.size(words) >= WINDOW, F.transform(
        starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))).otherwise(
        F.array().cast("array<bigint>"))


def _covered_words(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""
    by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    nothing = F.array(F.lit(None).cast("struct<hash:bigint,at:int>"))
    # Neighbours are zipped in: a lambda that looked them up would sort anew for each element.
    triples = F.arrays_zip(by_hash.alias("own"), F.concat(nothing, by_hash).alias("before"),
                           F.slice(by_hash, 2, F.size(hashes)).alias("after"))
    again = F.transform(F.filter(triples, lambda x: F.coalesce(
        (x["own"]["hash"] == x["before"]["hash"]) | (x["own"]["hash"] == x["after"]["hash"]), F.lit(False))), lambda x: x["own"]["at"])
    # Positions ascend, so each window adds the words that the next one doesn't cover.
    return F.aggregate(F.array_sort(again), F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                       lambda a, at: F.struct((a["n"] + F.least(F.lit(WINDOW), at - a["last"])).alias("n"),
                                              at.alias("last")), lambda a: a["n"])


def _worked_out(docs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns through a generator of one row.

    The optimizer would otherwise copy their expressions into every later use,
    and so split a text into words again for each of its words.
    """
    rest = docs.drop(*columns)
    return rest.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def measures(docs: DataFrame) -> DataFrame:
    """Add counts and ratios of the whole ``text`` to each document.

    A null text counts as empty.  Ratios of documents without words are 0.
    Columns of these names that the input already has are replaced.
    """
    def ratio(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = _worked_out(docs, {
        "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        "n_symbols": F.char_length(F.regexp_replace(text, NO_SYMBOLS, "")).cast("long"),
        "n_other_letters": F.char_length(F.regexp_replace(text, NO_OTHER_LETTERS, "")).cast("long"),
    })
    hashed = _worked_out(split, {"_hashes": _window_hashes(F.col("_words"))})
    counted = _worked_out(hashed, {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
                                 _covered_words(F.col("_hashes"))).otherwise(0).cast("long"),
    }).drop("_words", "_lines", "_hashes")
    return counted.withColumns({
        "chars_per_word": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "other_letter_ratio": ratio("n_other_letters", "word_chars"),
        "repeated_line_ratio": ratio("n_dup_lines", "n_lines"),
        "repeated_word_ratio": ratio("n_repeat_words", "n_words"),
    })


def compile_rules(rules: Iterable[Rule]) -> Column:
    """An array with the names of the rules that a row of measures breaks."""
    def breaks(rule: Rule) -> Column:
        outside = (F.col(rule.measure) < rule.least) | (F.col(rule.measure) > rule.most)
        return outside if rule.applies_to is None else outside & (F.col(rule.applies_to) <= rule.applies_up_to)

    broken = [F.when(breaks(rule), F.lit(rule.name)) for rule in rules]
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def judge(docs: DataFrame, base: Iterable[Rule] = BASE_RULES, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Measure documents and add ``base_failed``, ``broken_rules`` and ``kept``."""
    return measures(docs).withColumns({
        "base_failed": F.size(compile_rules(base)) > 0,
        "broken_rules": compile_rules([*base, *rules]),
    }).withColumn("kept", F.size("broken_rules") == 0)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that break no rule, with their own columns."""
    # Own columns travel in a struct, so that no measure replaces one of the same name.
    packed = docs.select("text", F.struct("*").alias("_row"))
    return judge(packed).where("kept").select("_row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "broken_rules")
