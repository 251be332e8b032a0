"""Line-level quality filtering that uses only built-in functions and requires no shuffle.

Each line is checked against punctuation, navigation and boilerplate rules, following C4 (Raffel et al., 2020)
and RefinedWeb (Penedo et al., 2023). Failing lines are removed, and a document that loses too much text is rejected.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canlake.functions.columns import let
from canlake.llm.text import text_or_empty

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
RULES = ("navigation", "boilerplate", "punctuation")

# Terminal punctuation, and the closing quotes and brackets that may follow it.
SENTENCE_ENDS = ".!?…:;。！？।؟"
CLOSING_PUNCTUATION = "\"')]”’»」"
# Delimiters between menu or breadcrumb entries.
MENU_SEPARATORS = ("|", " > ", " » ", " › ", " · ", " • ", " :: ")
# Link and button labels that appear on their own line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "learn more",
    "sign in",
    "sign up",
    "log in",
    "login",
    "log out",
    "share",
    "print",
    "contact us",
    "about us",
)
# Phrases found in legal notices, consent banners and prompts.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "uses cookies",
    "use of cookies",
    "use cookies",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our",
    "licensed under",
    "spdx-license-identifier",
    "copyright (c)",
    "copyright ©",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    max_symbols_per_word: float = 0.3
    """A line fails the punctuation rule if its symbols and double exclamation marks per word exceed this ratio."""
    min_unpunctuated_words: int = 30
    """A line with fewer words than this and no terminal punctuation fails the punctuation rule."""
    max_words_per_menu_entry: float = 4.0
    max_notice_chars: int = 240
    """Longer lines are treated as prose, even if they contain a boilerplate phrase."""
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_percent: int = 30
    """Maximum percentage of a document's characters, excluding newlines, that may be removed."""
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return all rows with the `text_metrics` and `cleaned_lines` fields, plus `base_failed` and `kept` flags.

    `base_failed` is true if the original text is too short or too repetitive. `kept` is true if it passes both checks
    and cleaning stays within `max_lost_percent`. Null text is treated as empty and fails. Rows are evaluated
    independently and are not deduplicated. New columns overwrite input columns of the same name.
    """
    text = text_or_empty(text_col)
    # Wrap the metrics in a generator so they are computed once, regardless of downstream filters and projections.
    report = F.explode(
        F.array(
            F.struct(
                text_metrics(text).alias("base"),
                cleaned_lines(text, rules).alias("lines"),
            )
        )
    )
    report_df = docs.select(F.struct("*").alias("row"), report.alias("report"))
    base = F.col("report.base")
    lines = F.col("report.lines")
    is_repetitive = (
        100 * base["n_repeat_words"] > rules.max_repeat_percent * base["n_words"]
    )
    base_failed = (base["n_words"] < rules.min_words) | is_repetitive
    is_valid = ~base_failed & (
        100 * lines["lost_chars"] <= rules.max_lost_percent * lines["line_chars"]
    )
    new_cols = [
        "report.base.*",
        "report.lines.*",
        base_failed.alias("base_failed"),
        is_valid.alias("kept"),
    ]
    new_col_names = report_df.select(new_cols).columns
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_col_names
    ]
    return report_df.select(*passthrough_cols, *new_cols)


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule in `RULES` that the line fails, or null if it passes. Blank lines always pass."""

    def apply_rules(line: Column, word_count: Column) -> Column:
        separator_count = _count_occurrences(line, MENU_SEPARATORS)
        is_menu = (separator_count >= 2) & (
            word_count - separator_count
            <= rules.max_words_per_menu_entry * (separator_count + 1)
        )
        is_label = (word_count <= 4) & F.btrim(F.lower(line), F.lit(" .…:<>«»")).isin(
            list(rules.navigation_labels)
        )
        phrases = F.lit(list(rules.boilerplate_phrases)).cast("array<string>")
        contains_phrase = let(
            F.lower(line),
            lambda lowered: F.exists(phrases, lambda phrase: lowered.contains(phrase)),
        )
        is_boilerplate = (F.length(line) <= rules.max_notice_chars) & contains_phrase
        is_noisy = (
            _count_occurrences(line, (*SYMBOLS, "!!"))
            > rules.max_symbols_per_word * word_count
        )
        has_terminal_punctuation = F.right(
            F.rtrim(line, F.lit(CLOSING_PUNCTUATION + " ")), F.lit(1)
        ).isin(list(SENTENCE_ENDS))
        is_fragment = (
            word_count < rules.min_unpunctuated_words
        ) & ~has_terminal_punctuation
        return (
            F.when(line == "", F.lit(None))
            .when(is_menu | is_label, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(is_noisy | is_fragment, "punctuation")
        )

    def check_trimmed_line(trimmed: Column) -> Column:
        return let(
            F.size(_split_words(trimmed)),
            lambda word_count: apply_rules(trimmed, word_count),
        )

    return let(F.btrim(line, F.lit(BLANKS)), check_trimmed_line)


def cleaned_lines(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of `clean_text`, `n_lines`, removed line counts per rule, `line_chars` and `lost_chars`."""

    def count_chars(lines: Column) -> Column:
        return F.length(F.concat_ws("", lines["text"])).cast("long")

    def count_failed_lines(lines: Column, rule: str) -> Column:
        return (
            F.size(F.filter(lines["rule"], lambda failed_rule: failed_rule == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    def summarize_lines(lines: Column) -> Column:
        return F.struct(
            F.concat_ws(
                "\n", F.filter(lines, lambda line: line["rule"].isNull())["text"]
            ).alias("clean_text"),
            F.size(lines).cast("long").alias("n_lines"),
            *(count_failed_lines(lines, rule) for rule in RULES),
            count_chars(lines).alias("line_chars"),
            count_chars(F.filter(lines, lambda line: line["rule"].isNotNull())).alias(
                "lost_chars"
            ),
        )

    def annotate_line(line: Column) -> Column:
        return F.struct(
            line.alias("text"), first_failed_rule(line, rules).alias("rule")
        )

    return let(F.transform(F.split(text, "\n"), annotate_line), summarize_lines)


def text_metrics(text: Column) -> Column:
    """Return a struct of document-level counts, splitting words on ASCII whitespace.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in a trigram that occurs more than once).
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    dup_line_count = let(
        _hash_strings(lines),
        lambda hashes: F.size(hashes) - F.size(F.array_distinct(hashes)),
    )

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_occurrences(text, tuple(SYMBOLS)),
            "n_dup_lines": dup_line_count,
            "n_repeat_words": let(
                _hash_strings(words),
                lambda hashes: let(_windows(hashes), _count_words_in_repeated_ngrams),
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(_split_words(text), compute_metrics)


def _split_words(text: Column) -> Column:
    """Split on ASCII whitespace. Literal replaces and a single-character split are several times faster than regex."""
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), BLANKS[1:], text
    )
    return F.array_remove(F.split(normalized, " "), "")


def _count_occurrences(text: Column, substrings: tuple[str, ...]) -> Column:
    """Count substring matches by replacing each with a placeholder one byte shorter and comparing byte lengths."""
    replaced = text
    for substring in substrings:
        replaced = F.replace(
            replaced, F.lit(substring), F.lit("\n" * (len(substring.encode()) - 1))
        )
    return F.octet_length(text) - F.octet_length(replaced)


def _hash_strings(strings: Column) -> Column:
    return F.transform(strings, lambda string: F.xxhash64(string))


def _windows(hashes: Column) -> Column:
    start_hashes = F.slice(
        hashes, 1, F.greatest(F.size(hashes) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    offsets = range(1, REPEAT_WINDOW)
    return F.transform(
        start_hashes,
        lambda start_hash, i: F.xxhash64(
            start_hash, *(hashes[i + offset] for offset in offsets)
        ),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Sort n-gram hashes so duplicates are adjacent, then count the words they cover, counting overlaps once."""

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (F.get(sorted_ngrams, i - 1)["hash"] == ngram["hash"]) | (
                F.get(sorted_ngrams, i + 1)["hash"] == ngram["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        new_word_counts = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    sorted_ngrams = F.sort_array(
        F.transform(
            windows,
            lambda ngram_hash, i: F.struct(ngram_hash.alias("hash"), i.alias("place")),
        )
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        let(let(sorted_ngrams, find_duplicate_positions), count_covered_words),
    ).otherwise(0)
