"""Quality filters that compare a document's histograms with its language profile.

Prose in a given language has a stable distribution of letters, capitals, digits, spaces and
punctuation, and stable frequencies of its most common words. Menus, tables, all-caps text and
symbol noise do not. Both histograms are compared with the language profile using Jensen-Shannon
distance, which ranges from 0 to 1.

Only built-in Spark expressions are used, and evaluating documents requires no shuffle unless the
profile table is too large to broadcast.
"""

import json
import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    grouping,
    inline,
    isnotnull,
    length,
    lit,
    log,
    log2,
    map_from_entries,
    map_keys,
    map_values,
    median,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from crestline.functions.columns import evaluate_once
from crestline.llm.frames import columns_except
from crestline.operators.skew import broadcast_or_salted_join
from crestline.storage.scratch import materialize

CHARACTER_CLASSES = (
    "letters",
    "spaces",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
)

# Lowercase or caseless letters and spaces, which make up nearly all prose.
_PLAIN_TEXT_PATTERN = r"[a-z \p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_CAPITALS = r"\p{Lu}\p{Lt}"
_DIGITS = r"\p{N}"
# Standard sentence punctuation. Any remaining character counts as a symbol.
_PUNCTUATION = r""".,;:?'"()¿¡、。，\p{Pd}\p{Pi}\p{Pf}"""
# Characters typical of leftover markup, which are reported separately.
_MARKUP = "#*$%&|<>"
# Maximum number of profiles inlined in the query plan. Above this, a join gives the same results.
_MAX_INLINE_LANGUAGES = 100


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    Short texts deviate from a profile by chance, so a divergence (a squared distance) may exceed
    its limit by ``noise`` times the divergence expected from sampling alone. Texts shorter than
    ``min_words`` are rejected without computing distances.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.27
    noise: float = 2.0


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of a language's character classes and common words (among all words)."""

    characters: Sequence[float]
    words: Mapping[str, float]


@dataclass(frozen=True)
class LanguageProfiles:
    """A ``table`` of ``reference`` profiles by ``lang``, plus fallback character frequencies."""

    table: DataFrame
    characters: Sequence[float]

    @property
    def languages(self) -> dict[str, LanguageProfile]:
        """All profiles, collected to the driver and keyed by language."""
        return {
            lang: LanguageProfile(characters, dict(sorted(words.items())))
            for lang, (characters, words) in self.table.collect()
        }


def fit_language_profiles(
    docs: DataFrame,
    num_common_words: int = 20,
    max_word_chars: int = 5,
    min_chars: int = 10_000,
) -> LanguageProfiles:
    """Compute character and word frequencies for each ``lang`` across all documents.

    Character frequencies are medians over documents, which makes them robust to junk text. Common
    words are the most frequent words of up to ``max_word_chars`` characters, i.e. function words.
    Any language with at least ``min_chars`` characters gets a profile, regardless of corpus size.
    """
    # Rounded fractions have few distinct values, which keeps the exact median aggregate small.
    rounded_fractions = {
        name: F.round(fraction, 3)
        for name, fraction in zip(CHARACTER_CLASSES, _character_class_fractions())
    }
    stats_df = _with_character_stats(
        docs.select("lang", "text").filter("text != ''")
    ).withColumns(rounded_fractions)
    medians = array(*map(median, CHARACTER_CLASSES))
    agg_columns = grouping("lang").alias("is_corpus"), F.sum("n_chars").alias("size")
    totals_df = materialize(
        stats_df.rollup("lang").agg(*agg_columns, medians.alias("shares"))
    )
    denominator = when(col("whole") > 0, col("whole")).otherwise(1.0)
    normalized_df = totals_df.withColumn("whole", _array_sum(col("shares"))).withColumn(
        "characters", transform("shares", lambda fraction: fraction / denominator)
    )
    corpus_row = normalized_df.filter("is_corpus = 1 AND size > 0").first()
    languages_df = normalized_df.filter(isnotnull("lang") & (col("size") >= min_chars))

    words_df = _compute_common_words(
        docs.filter(isnotnull("lang")), num_common_words, max_word_chars
    )
    profile = struct("characters", coalesce("words", create_map()).alias("words"))
    profiles_df = languages_df.join(words_df, "lang", "left").select(
        "lang", profile.alias("reference")
    )
    corpus_fractions = (
        corpus_row.characters if corpus_row else [0.0] * len(CHARACTER_CLASSES)
    )
    return LanguageProfiles(materialize(profiles_df), corpus_fractions)


def _compute_common_words(docs: DataFrame, limit: int, max_chars: int) -> DataFrame:
    """Return the relative frequencies of the most common short ``words`` for each ``lang``."""
    exploded_df = docs.select("lang", explode(_words()).alias("word"))
    short_word = when(length("word") <= max_chars, col("word")).alias("word")
    counts_df = materialize(exploded_df.groupBy("lang", short_word).count())
    totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("n_words"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words_df = (
        counts_df.dropna().withColumn("place", rank).filter(col("place") <= limit)
    )
    frequencies = collect_list(struct("word", col("count") / col("n_words")))
    words = map_from_entries(sort_array(frequencies)).alias("words")
    return top_words_df.join(totals_df, "lang").groupBy("lang").agg(words)


def evaluate_quality(
    docs: DataFrame,
    profiles: LanguageProfiles | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a pass/fail flag for each ``text``.

    If ``profiles`` is omitted, profiles are fitted on ``docs``.

    Words are split on ASCII whitespace. The added columns are ``n_words``; ``word_chars``;
    ``n_symbols`` (markup characters); ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line); ``n_repeat_words`` (words in a repeated trigram); ``base_failed`` (too short or too
    repetitive); ``kept``; ``character_distance``; and ``word_distance``.

    A null text has no words and is rejected. Distances are null for texts that are too short. A
    document whose ``lang`` is null or has no profile is compared only with the corpus-wide
    character frequencies. Each row is evaluated separately, even if it is a duplicate or has no ID.
    """
    profiles = profiles or fit_language_profiles(docs)
    metrics = struct(
        "n_words",
        (col("n_chars") - col("n_blanks") - _count_characters(r"\s")).alias(
            "word_chars"
        ),
        _count_characters(_MARKUP).alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        "base_failed",
        (~col("base_failed") & _is_within_distance_limits(rules)).alias("kept"),
        "character_distance",
        "word_distance",
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    input_df = docs.select(struct("*").alias("row"), "lang", "text")
    with_profile_df, may_be_common = _with_language_profile(input_df, profiles)
    metrics_df = (
        _with_character_stats(with_profile_df)
        .withColumn("words", _words())
        .withColumn("n_words", size("words").cast("long"))
        .withColumn(
            "lines", F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
        )
        .transform(_with_repeated_words)
        .withColumn("base_failed", (col("n_words") < rules.min_words) | is_repetitive)
        .transform(_with_distances, may_be_common, profiles.characters, rules.min_words)
        # The generator blocks predicate pushdown, so filters cannot recompute the metrics.
        .select("row", inline(array(metrics)))
    )
    metric_columns = metrics_df.columns[1:]
    return metrics_df.select(
        *(f"row.{name}" for name in columns_except(docs, metric_columns)),
        *metric_columns,
    )


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two probability arrays."""

    def divergence_term(prob: Column, other_prob: Column) -> Column:
        return when(
            prob > 0, prob * log2(2 * prob / (prob + other_prob)) / 2
        ).otherwise(0.0)

    terms = zip_with(p, q, lambda a, b: divergence_term(a, b) + divergence_term(b, a))
    return sqrt(F.abs(_array_sum(terms)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _words() -> Column:
    trimmed = btrim("text", lit(string.whitespace))
    return coalesce(split(nullif(trimmed, lit("")), r"\s+"), array())


def _with_character_stats(docs: DataFrame) -> DataFrame:
    """Add the text length, space count and ``marked``, the text minus plain letters and spaces."""
    without_spaces = replace("text", lit(" "))
    return docs.withColumn("text", coalesce("text", lit(""))).withColumns(
        {
            "n_chars": length("text"),
            "n_blanks": octet_length("text") - octet_length(without_spaces),
            "marked": regexp_replace("text", _PLAIN_TEXT_PATTERN, ""),
        }
    )


def _count_characters(characters: str) -> Column:
    return length(regexp_replace("marked", f"[^{characters}]+", "")).cast("long")


def _character_class_fractions() -> list[Column]:
    """Return the fraction of a text's characters in each of ``CHARACTER_CLASSES``."""
    class_patterns = (r"\s", _CAPITALS, _DIGITS, _PUNCTUATION)
    other_whitespace, capitals, digits, punctuation = map(
        _count_characters, class_patterns
    )
    letters = col("n_chars") - col("n_blanks") - length("marked")
    symbols = length(regexp_replace("marked", f"[{''.join(class_patterns)}]+", ""))
    counts = (
        letters,
        col("n_blanks") + other_whitespace,
        capitals,
        digits,
        punctuation,
        symbols,
    )
    return [try_divide(count, "n_chars") for count in counts]


def _array_indices(column: str) -> Column:
    return when(size(column) > 0, sequence(lit(0), size(column) - 1)).otherwise(array())


def _with_repeated_words(parts: DataFrame) -> DataFrame:
    """Count the words in repeated trigrams, sorting the trigrams to make duplicates adjacent."""
    n_trigrams = greatest(size("words") - 2, lit(0))
    shifted_words = (
        F.slice("words", offset + 1, n_trigrams).alias(f"word{offset}")
        for offset in range(3)
    )
    trigrams = arrays_zip(
        *shifted_words, F.slice(_array_indices("words"), 1, n_trigrams).alias("start")
    )

    def equals_next(index: Column) -> Column:
        left = get("windows", index)
        right = get("windows", index + 1)
        return (
            (left.word2 == right.word2)
            & (left.word1 == right.word1)
            & (left.word0 == right.word0)
        )

    def get_pair_word_positions(index: Column) -> Column:
        starts = (
            get("windows", index + pair_offset)["start"] for pair_offset in (0, 1)
        )
        return array(*(start + offset for start in starts for offset in range(3)))

    duplicate_indices = F.filter(_array_indices("windows"), equals_next)
    repeated_positions = array_distinct(
        flatten(transform(duplicate_indices, get_pair_word_positions))
    )
    trigrams_df = parts.withColumn("windows", sort_array(trigrams))
    return trigrams_df.withColumn(
        "n_repeat_words", size(repeated_positions).cast("long")
    )


def _with_language_profile(
    df: DataFrame, profiles: LanguageProfiles
) -> tuple[DataFrame, Callable]:
    """Add each row's language profile as ``reference``.

    Also returns a predicate that matches at least all of that profile's common words.
    """
    if profiles.table.count() > _MAX_INLINE_LANGUAGES:
        joined_df = broadcast_or_salted_join(df, profiles.table, ["lang"], how="left")
        return joined_df, lambda word: array_contains(map_keys("reference.words"), word)
    profiles_by_lang = profiles.languages
    profiles_json = json.dumps(
        {lang: asdict(profile) for lang, profile in profiles_by_lang.items()}
    )
    schema = (
        "map<string, struct<characters: array<double>, words: map<string, double>>>"
    )
    vocabulary = {
        word for profile in profiles_by_lang.values() for word in profile.words
    }
    profile_column = try_element_at(from_json(lit(profiles_json), schema), "lang")
    return df.withColumn("reference", profile_column), lambda word: word.isin(
        *vocabulary
    )


def _with_distances(
    parts: DataFrame,
    may_be_common: Callable,
    of_corpus: Sequence[float],
    min_words: int,
) -> DataFrame:
    def is_run_end(index: Column) -> Column:
        return ~get("common", index).eqNullSafe(get("common", index + 1))

    def get_word_frequency(word: Column) -> Column:
        run_index = array_position("run_words", word).cast("int") - 1
        count = get("run_ends", run_index) - coalesce(
            get("run_ends", run_index - 1), lit(-1)
        )
        return coalesce(try_divide(count, "n_words"), lit(0.0))

    def append_other_bin(frequencies: Column) -> Column:
        return array_append(
            frequencies, greatest(1 - _array_sum(frequencies), lit(0.0))
        )

    character_distance = jensen_shannon_distance(
        array(*_character_class_fractions()),
        coalesce("reference.characters", lit(list(of_corpus))),
    )
    word_distance = jensen_shannon_distance(
        append_other_bin(col("word_shares")),
        append_other_bin(map_values("reference.words")),
    )
    has_min_words = col("n_words") >= max(min_words, 1)
    return (
        parts.withColumn("common", sort_array(F.filter("words", may_be_common)))
        .withColumn("run_ends", F.filter(_array_indices("common"), is_run_end))
        .withColumn(
            "run_words",
            evaluate_once(transform("run_ends", lambda end: get("common", end))),
        )
        .withColumn(
            "word_shares", transform(map_keys("reference.words"), get_word_frequency)
        )
        .withColumn("character_distance", when(has_min_words, character_distance))
        .withColumn("word_distance", when(has_min_words, word_distance))
    )


def _is_within_distance_limits(rules: QualityRules) -> Column:
    def is_within_limit(
        distance_column: str,
        limit: float,
        degrees_of_freedom: Column,
        sample_size: Column,
    ) -> Column:
        # A sample of n from a histogram with k + 1 bins diverges from it by about k / (8 n ln 2).
        sampling_divergence = try_divide(
            degrees_of_freedom, 8 * log(lit(2.0)) * sample_size
        )
        max_divergence = limit**2 + rules.noise * sampling_divergence
        return coalesce(col(distance_column) ** 2 <= max_divergence, lit(True))

    character_dof = lit(len(CHARACTER_CLASSES) - 1)
    n_chars = length("text")
    word_dof = size("word_shares")
    n_words = col("n_words")
    within_character_limit = is_within_limit(
        "character_distance", rules.max_character_distance, character_dof, n_chars
    )
    return within_character_limit & is_within_limit(
        "word_distance", rules.max_word_distance, word_dof, n_words
    )
