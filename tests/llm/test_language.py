import zlib
from collections import Counter

import numpy as np
import pytest

from specimenflow.llm import queries
from specimenflow.llm.kneser_ney import CODE_POINTS, CharacterModel
from specimenflow.llm.language import (
    LanguageSettings,
    DistributedLanguageIdentifier,
    drop_rejected_languages,
    fit_language_identifier,
)
from tests.compare import get_executed_plan, records, read_table_records
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

TRAINED_LANGUAGES = ["aa", "bb", "cc"]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(60, n, lang), lang)
        for lang in TRAINED_LANGUAGES
        for n in range(80)
    ]
    rows += [
        (1, None, "aa"),
        (2, "", "zz"),
        (3, generate_text(60, 0, "dd"), None),
        (None, "1 2", "yy"),
    ]
    return fit_language_identifier(with_conflicting_columns(documents(spark, rows)))


def predict_languages(spark, identifier, texts):
    docs_df = documents(spark, enumerate(texts))
    return records(docs_df.select(identifier.predict("text").alias("p")).select("p.*"))


def codes(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def test_probabilities_match_reference_kneser_ney_and_sum_to_one():
    text = generate_text(60, 0)
    counts = {3: Counter(text[n : n + 3] for n in range(len(text) - 2))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def expected_prob(ngram):
        if not ngram:
            return 1 / CODE_POINTS
        ngram_counts = counts[len(ngram)]
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        n1, n2 = (list(ngram_counts.values()).count(n) for n in (1, 2))
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        if not context_counts:
            return expected_prob(ngram[1:])
        discounted_count = max(ngram_counts[ngram] - discount, 0)
        return (
            discounted_count + discount * len(context_counts) * expected_prob(ngram[1:])
        ) / sum(context_counts)

    model = CharacterModel(codes(counts[3]), np.array(list(counts[3].values())))
    ngrams = [*counts[3], "xth", "thx", "xxx", "hhe"]
    assert model.probabilities(codes(ngrams)) == pytest.approx(
        list(map(expected_prob, ngrams))
    )
    for context in ("th", "xh", "xx"):
        continuations = codes([context + " "]).repeat(CODE_POINTS, axis=0)
        continuations[:, 2] = np.arange(CODE_POINTS)
        assert model.probabilities(continuations).sum() == pytest.approx(1)


def test_pruned_model_computes_statistics_from_unpruned_counts(spark):
    text, max_ngrams = generate_text(200, 0, "bb"), 30
    padded = f"  {text} "
    counts = {3: Counter(padded[n : n + 3] for n in range(len(padded) - 2))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def expected_prob(ngram):
        if not ngram:
            return 1 / CODE_POINTS
        ngram_counts = counts[len(ngram)]
        top_ngrams = sorted(
            ngram_counts,
            key=lambda other: (-ngram_counts[other], other.encode("utf-32-le")),
        )[:max_ngrams]
        total = sum(
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        )
        n1, n2 = (list(ngram_counts.values()).count(n) for n in (1, 2))
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        probs = {
            other: (ngram_counts[other] - discount) / total
            for other in top_ngrams
            if other[:-1] == ngram[:-1]
        }
        return probs.get(ngram, 0) + (1 - sum(probs.values())) * expected_prob(
            ngram[1:]
        )

    settings = LanguageSettings(order=3, max_ngrams=max_ngrams)
    model = fit_language_identifier(
        documents(spark, [(1, text, "bb")]), settings
    ).models["bb"]
    ngrams = [*counts[3], "xsc", "scx", "xxx"]
    assert len(counts[2]) > max_ngrams
    assert model.probabilities(codes(ngrams)) == pytest.approx(
        list(map(expected_prob, ngrams))
    )


def test_distributed_identifier_matches_local_identifier(spark):
    rows = [
        (n, generate_text(30, n, lang), lang)
        for lang in TRAINED_LANGUAGES
        for n in range(30)
    ]
    rows += [
        rows[0],
        (1, None, "aa"),
        (2, "", "zz"),
        (None, generate_text(60, 0, "dd"), None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))

    def collect_predictions(identifier):
        predictions_df = identifier.with_prediction(docs_df, "verdict").orderBy(
            "text", "doc_id"
        )
        return predictions_df.select("doc_id", "verdict.*").toArrow()

    local = fit_language_identifier(docs_df)
    distributed = fit_language_identifier(
        docs_df, LanguageSettings(max_local_ngrams=30)
    )
    assert (
        isinstance(distributed, DistributedLanguageIdentifier)
        and LanguageSettings().max_ngrams is None
    )
    assert local.calibrations and distributed.calibrations == local.calibrations
    actual = collect_predictions(distributed)
    expected = collect_predictions(local)
    for name in ("doc_id", "lang_pred", "rejected"):
        assert actual[name].to_pylist() == expected[name].to_pylist()
    for name in ("score", "cross_entropy"):
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9
        )


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    langs = [lang for lang in [*TRAINED_LANGUAGES, "dd"] for _ in range(30)]
    texts = [
        generate_text(3 + n % 30, 500 + n, lang).title() for n, lang in enumerate(langs)
    ]
    assert (
        list(identifier.models) == sorted(identifier.calibrations) == TRAINED_LANGUAGES
    )
    for lang, pred in zip(langs, predict_languages(spark, identifier, texts)):
        assert pred.rejected == (lang == "dd") == (pred.score < 0.5)
        assert pred.lang_pred == lang or (
            pred.rejected and pred.lang_pred in TRAINED_LANGUAGES
        )


def test_prediction_uses_full_text(spark, identifier):
    (pred,) = predict_languages(
        spark,
        identifier,
        [generate_text(20_000, 1, "aa") + generate_text(150_000, 1, "bb")],
    )
    assert pred.lang_pred == "bb"


def test_texts_without_letters_are_undetermined(spark, identifier):
    for pred in predict_languages(
        spark, identifier, [None, "", " \n", "12 + 3 = 15", "…😀\0"]
    ):
        assert (pred.lang_pred, pred.score, pred.cross_entropy, pred.rejected) == (
            "und",
            0,
            None,
            True,
        )


def test_language_filter_preserves_schema_and_duplicates_without_shuffle(
    spark, identifier
):
    rows = [
        (1, generate_text(9, 1)),
        (1, generate_text(9, 1)),
        (None, generate_text(9, 2)),
        (3, None),
        (4, generate_text(9, 1, "dd")),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    accepted_df = drop_rejected_languages(docs_df, identifier)
    assert accepted_df.schema == docs_df.schema and "Exchange" not in get_executed_plan(
        accepted_df
    )
    assert [row.doc_id for row in accepted_df.collect()] == [1, 1, None]


def test_pruned_models_break_ties_alphabetically(spark):
    docs_df = documents(
        spark, [(1, generate_text(50, 1), "y"), (2, generate_text(50, 1), "x")]
    )
    identifier = fit_language_identifier(docs_df, LanguageSettings(max_ngrams=40))
    assert (
        predict_languages(spark, identifier, [generate_text(5, 2)])[0].lang_pred == "x"
    )


def test_untrained_identifier_rejects_only_texts_without_letters(spark):
    identifier = fit_language_identifier(documents(spark, []))
    preds = predict_languages(spark, identifier, ["word", None])
    assert [(pred.lang_pred, pred.rejected) for pred in preds] == [
        ("und", False),
        ("und", True),
    ]


def test_query_is_accurate_on_held_out_documents(spark, sample_folder):
    labels = {d.doc_id: d.lang for d in read_table_records(sample_folder, "documents")}
    preds = records(queries.document_languages(spark, sample_folder))
    assert sorted(r.doc_id for r in preds) == sorted(labels)
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in preds
    )
    assert all(0 <= r.score <= 1 for r in preds)
    assert (
        np.mean([r.lang_pred == labels[r.doc_id] for r in preds if r.held_out]) > 0.98
    )
    assert np.mean([r.rejected for r in preds]) < 0.02
