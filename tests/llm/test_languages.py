"""Tests for language identification: held-out accuracy, mixed-language proportions and edge cases."""

import random
import zlib

import pytest

from mailtremor.llm import queries
from mailtremor.llm.languages import filter_by_language_score, train_language_model
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    read_parquet_rows,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ri to na me su ho",
    "bb": "sch ung ei ber en ach me",
    "cc": "ла но ми ру ка те",
}


def generate_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(lang, 200, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 6)
    ]
    rows += [
        (90, generate_text("aa", 500), None),
        (91, None, "aa"),
        (92, "123 !!!", "letterless"),
    ]
    return train_language_model(documents(spark, rows))


def detect_languages(spark, model, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.identify("text"))
        .collect()
    )
    return [prediction for _, prediction in sorted(rows)]


def test_identifies_language_of_held_out_documents(spark, medium_tables):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(medium_tables, "documents")
    }
    result = queries.predicted_languages(spark, medium_tables).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.95
    assert all(0 <= row.score <= 1 for row in result)


def test_recovers_known_language_proportions(spark, model):
    mixtures = [
        {"aa": 300},
        {"aa": 210, "bb": 90},
        {"aa": 60, "bb": 90, "cc": 150},
        {"bb": 290, "aa": 10},
    ]
    texts = [
        " ".join(generate_text(lang, num_words) for lang, num_words in mixture.items())
        for mixture in mixtures
    ]
    for mixture, prediction in zip(mixtures, detect_languages(spark, model, texts)):
        assert prediction.shares == pytest.approx(
            {lang: num_words / 300 for lang, num_words in mixture.items()}, abs=0.02
        )
        assert (prediction.lang, prediction.score) == (
            max(mixture, key=mixture.get),
            pytest.approx(max(mixture.values()) / 300, abs=0.02),
        )


def test_single_foreign_word_does_not_add_second_language(spark, model):
    assert detect_languages(
        spark, model, [f"{generate_text('aa', 40)} {generate_text('cc', 1)}"]
    )[0].shares == {"aa": 1.0}


def test_long_text_is_not_truncated(spark, model):
    assert (
        detect_languages(
            spark,
            model,
            [f"{generate_text('aa', 40_000)} {generate_text('bb', 50_000).upper()}"],
        )[0].lang
        == "bb"
    )


@pytest.mark.parametrize(
    "letters", ["山川日月水火木金", "あいうかきくサシ", "กขคงจฉชซ"]
)
def test_paragraph_without_spaces_is_weighted_by_length(spark, letters):
    # The paragraphs are synthetic sequences of random letters.
    def generate_paragraph(length: int, seed: int) -> str:
        return "".join(random.Random(seed).choices(letters, k=length))

    model = train_language_model(
        documents(
            spark,
            [
                (1, generate_paragraph(5_000, 1), "uu"),
                (2, generate_text("aa", 1_000, 1), "aa"),
            ],
        )
    )
    texts = [
        f"{generate_paragraph(300, 2)}\n{generate_text('aa', 3)}\n{generate_paragraph(300, 3)}",
        f"{generate_paragraph(28, 4)} {generate_text('aa', 3)}",
        f"{generate_paragraph(40, 5)} {generate_text('aa', 100)}",
    ]
    long_pred, short_pred, quote_pred = detect_languages(spark, model, texts)
    assert [long_pred.lang, short_pred.lang, quote_pred.lang] == ["uu", "uu", "aa"]
    assert long_pred.shares["uu"] > 0.95 and 0.05 < quote_pred.shares["uu"] < 0.2
    assert [
        row.lang
        for row in filter_by_language_score(
            documents(spark, [(1, texts[0], "uu")]), model
        ).collect()
    ] == ["uu"]


def test_words_without_ascii_spaces_are_not_counted_as_one_word(spark, model):
    texts = [
        f"{generate_text('cc', 90).replace(' ', separator)} {generate_text('aa', 10)}"
        for separator in ("", "\u00a0", ",")
    ]
    for prediction in detect_languages(spark, model, texts):
        assert prediction.shares == pytest.approx({"cc": 0.9, "aa": 0.1}, abs=0.02)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [text for _, text in make_edge_case_rows()] + ["12 ½ ²", "\u0301", "ª"]
    assert model.languages == ["aa", "bb", "cc"]
    for text, prediction in zip(texts, detect_languages(spark, model, texts)):
        if any(char.isalpha() for char in text or ""):
            assert prediction.lang in model.languages and 0 < prediction.score <= 1
        else:
            assert tuple(prediction) == ("und", 0, {})


def test_filter_relabels_retained_rows_with_predicted_language(spark, model):
    rows = [
        (1, generate_text("bb", 30), "aa"),
        (1, generate_text("bb", 30), "aa"),
        (None, generate_text("cc", 2)),
        (2, None),
        (3, "..."),
    ]
    filtered_df = filter_by_language_score(documents(spark, rows), model)
    assert filtered_df.columns == documents(spark, rows).columns
    assert sort_rows(filtered_df.select("doc_id", "lang").collect()) == [
        (None, "cc"),
        (1, "bb"),
        (1, "bb"),
    ]


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    unlabelled_df = documents(spark, [(1, "words"), (2, "123"), (3, None)])
    model = train_language_model(unlabelled_df)
    assert detect_languages(spark, model, ["words"])[0].lang == "und"
    assert [
        row.doc_id for row in filter_by_language_score(unlabelled_df, model).collect()
    ] == [1]


def test_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(
            documents(spark, [(i, "text", str(i)) for i in range(4)]), max_languages=3
        )
