"""Test quality rules against a pure Python reference. The low-quality samples are synthetic."""

import re
import unicodedata
from collections import Counter
from math import log2, sqrt

import pytest
from pyspark.sql.functions import char, col, repeat

from crestline.llm.quality import (
    CHARACTER_CLASSES,
    evaluate_quality,
    fit_language_profiles,
)
from tests.compare import records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    documents,
    generate_text,
)

GERMAN_STOPWORDS = "der die und den von zu das mit sich des auf".split()


def compute_text_stats(text: str | None) -> dict:
    words = re.findall(r"\S+", text or "", re.ASCII)
    lines = [
        line for line in (text or "").split("\n") if re.search(r"\S", line, re.ASCII)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def class_of(character: str) -> str:
    if character in " \n.":
        return "punctuation" if character == "." else "spaces"
    class_by_category = {"Ll": "letters", "Lu": "capitals", "Nd": "digits"}
    return class_by_category.get(unicodedata.category(character), "symbols")


def distance(p: list[float], q: list[float]) -> float:
    symmetric_pairs = [(a, b) for pair in zip(p, q) for a, b in (pair, pair[::-1])]
    return sqrt(
        sum(a * log2(2 * a / (a + b)) / 2 for a, b in symmetric_pairs if a > 1e-12)
    )


@pytest.fixture(scope="module")
def references(spark):
    texts = [generate_text(400, seed) for seed in range(20)] + [
        generate_text(400, n, GERMAN_STOPWORDS) for n in range(20)
    ]
    langs = ["en"] * 20 + ["de"] * 20 + ["en", "rare", None]
    return fit_language_profiles(
        documents(spark, [*texts, "#$% " * 900, "few", None], lang=langs)
    )


def test_profiles_are_per_language_and_robust_to_outliers(references):
    assert references.languages.keys() == {"en", "de"}
    english_profile = references.languages["en"]
    words = [
        word for seed in range(20) for word in generate_text(400, seed).split()
    ] + ["#$%"] * 900
    assert (
        english_profile.words["the"] == words.count("the") / len(words)
        and "der" not in english_profile.words
    )
    assert english_profile.characters[CHARACTER_CLASSES.index("symbols")] == 0


def test_text_stats_match_reference_including_edge_cases(spark, references):
    texts = [
        *EDGE_CASE_TEXTS,
        *["a b c d a b c\n \n \nx <y>\nx <y>\r\nx <y>\n\n#|"] * 2,
        *("w " * size for size in (2, 3, 4, 60)),
        *(generate_text(size) for size in (49, 50)),
        f"{generate_text(25, 1)} {generate_text(25, 1)} {generate_text(50, 2)}",
        f"{generate_text(100_000)} {generate_text(60_000)}",
    ]
    ids = [None, *(i // 2 for i in range(1, len(texts)))]
    extra_columns = make_conflicting_columns(len(texts), "kept", "words", "windows") | {
        "lang": ["en", None] * 8
    }
    rows = records(
        evaluate_quality(documents(spark, texts, ids, **extra_columns), references)
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row == row | compute_text_stats(row["text"]) | {
            "words": "mine",
            "a.b `c`": "mine",
        }
        assert row["kept"] == (not row["base_failed"])
        assert (row["character_distance"] is None) == (row["n_words"] < 50)


def test_distance_filters_reject_low_quality_text_and_keep_prose(spark, references):
    text = generate_text(300, 99)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", " | "),
        text.replace(" ", "$$ "),
        generate_text(300, 9, GERMAN_STOPWORDS),
    ]
    low_quality_texts.append(" ".join(map(str, range(1000, 1300))))
    texts = low_quality_texts + [
        generate_text(50 + seed, 100 + seed) for seed in range(60)
    ]
    scored_df = evaluate_quality(
        documents(spark, texts, lang=["en"] * len(texts)), references
    )
    english_profile = references.languages["en"]
    for doc_id, row in collect_by_id(scored_df).items():
        assert not row["base_failed"] and row["kept"] == (
            doc_id >= len(low_quality_texts)
        )
        class_counts, words = Counter(map(class_of, row["text"])), row["text"].split()
        class_freqs = [
            class_counts[name] / len(row["text"]) for name in CHARACTER_CLASSES
        ]
        assert row["character_distance"] == pytest.approx(
            distance(class_freqs, english_profile.characters)
        )
        doc_freqs = [words.count(w) / len(words) for w in english_profile.words]
        profile_freqs = [*english_profile.words.values()]
        expected = distance(
            [*doc_freqs, 1 - sum(doc_freqs)], [*profile_freqs, 1 - sum(profile_freqs)]
        )
        assert row["word_distance"] == pytest.approx(expected)


def test_unknown_language_uses_character_distance_only(spark, references):
    texts = [generate_text(200, 1, GERMAN_STOPWORDS), generate_text(200, 1).upper()]
    rows = collect_by_id(
        evaluate_quality(documents(spark, texts, lang=["rare", None]), references)
    )
    assert rows[0]["kept"] and not rows[1]["kept"] and rows[0]["word_distance"] is None


@pytest.mark.parametrize(("languages", "chars"), [(1, 1_000_000), (130, 10_000)])
def test_low_resource_language_scores_are_independent_of_other_languages(
    spark, languages, chars
):
    texts = [
        generate_text(100, 99),
        *(generate_text(300, seed, GERMAN_STOPWORDS) for seed in range(5)),
    ]
    german_df = documents(spark, texts, lang=["de"] * len(texts))
    other_languages_df = spark.range(100, 230).select(
        col("id").alias("doc_id"),
        repeat(char(97 + col("id") % 26), chars).alias("text"),
        (col("id") % languages).cast("string").alias("lang"),
    )
    combined_profiles = fit_language_profiles(german_df.unionByName(other_languages_df))
    baseline = collect_by_id(evaluate_quality(german_df))
    actual = collect_by_id(evaluate_quality(german_df, combined_profiles))
    for doc_id, row in baseline.items():
        assert row["kept"] == (doc_id > 0) and actual[doc_id] == pytest.approx(row)
    assert len(combined_profiles.languages) == languages + 1
    unknown_language_rows = collect_by_id(
        evaluate_quality(
            documents(spark, texts[:2], lang=["rare", None]), combined_profiles
        )
    )
    assert [row["word_distance"] for row in unknown_language_rows.values()] == [
        None,
        None,
    ]


def test_evaluation_is_single_pass_without_udfs_or_shuffles(
    spark, references, tmp_path
):
    documents(spark, ["a"], lang=["en"]).write.parquet(str(tmp_path / "docs"))
    filtered_df = evaluate_quality(
        spark.read.parquet(str(tmp_path / "docs")), references
    ).filter("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("arrays_zip") == 1
    )


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [], lang=[])).isEmpty()
