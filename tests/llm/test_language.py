import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from rainspark.llm import language
from rainspark.llm.queries import language_identification
from rainspark.session import create_local_dataframe
from rainspark.sources.tables import load_table
from tests.llm.corpora import documents
from tests.support import records, values

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru"],
    "bb": ["sch", "ein", "ö"],
    "cc": ["да", "не", "то"],
}


def generate_language_text(lang, num_words, seed=0):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, generate_language_text(lang, 500, seed=1)) for lang in SYLLABLES]
    return language.train_language_model(
        create_local_dataframe(spark, rows, "lang string, text string")
    )


def test_identifies_languages_and_shares_in_mixed_text(model):
    texts = [
        f"{generate_language_text('aa', 30)} 12 ?! {generate_language_text('cc', 70).upper()}.",
        f"{generate_language_text('bb', 200)} {generate_language_text('aa', 1)}",
    ]
    mixed, nearly_monolingual = model.identify(pa.array(texts)).to_pylist()
    shares = {component["lang"]: component["share"] for component in mixed["mixture"]}
    assert shares == pytest.approx({"cc": 0.7, "aa": 0.3}, abs=0.01)
    assert (mixed["lang"], mixed["words"]) == ("cc", 100)
    assert nearly_monolingual["mixture"] == [{"lang": "bb", "share": 1}]


def test_em_log_likelihood_matches_grid_search():
    likelihoods = np.random.default_rng(0).beta(0.5, [1, 0.7], (400, 2)) + 1e-4
    _, log_likelihood = language.estimate_mixture_weights(likelihoods)
    grid_max = max(
        np.log(likelihoods @ [share, 1 - share]).sum()
        for share in np.linspace(0, 1, 1001)
    )
    assert log_likelihood == pytest.approx(grid_max, abs=0.4)


def test_filter_requires_letters_and_majority_language(spark, model):
    texts = [
        generate_language_text("aa", 5),
        " ".join(generate_language_text(lang, 40) for lang in SYLLABLES),
        "1 + 1",
        None,
    ]
    assert values(
        language.filter_by_language_share(documents(spark, texts), model), "doc_id"
    ) == [0]


def test_held_out_accuracy_has_no_label_leakage(spark, fleet, tmp_path):
    docs = load_table(spark, fleet, "documents")
    corrupted_lang = when(crc32(col("doc_id").cast("string")) % 5 == 0, "xx").otherwise(
        col("lang")
    )
    docs.withColumn("lang", corrupted_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = records(
        language_identification(spark, str(tmp_path)).join(docs, "doc_id")
    )
    assert len(predictions) == docs.count() and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    is_correct = [
        row["lang_pred"] == row["lang"] for row in predictions if row["held_out"]
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.97


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    model = language.train_language_model(odd_docs)
    predictions = values(
        language.identify_languages(odd_docs, model), "language", "doc_id"
    )
    assert [row["lang"] for row in predictions] == [
        "en",
        "de",
        "en",
        "en",
        *["und"] * 3,
        "en",
        "en",
    ]
    empty_model = language.train_language_model(no_docs)
    predictions = values(language.identify_languages(odd_docs, empty_model), "language")
    assert {(row["lang"], row["share"]) for row in predictions} == {("und", 0)}
    filtered_df = language.filter_by_language_share(odd_docs, empty_model)
    assert (
        filtered_df.collect()
        == odd_docs.where("not ifnull(doc_id, 0) in (2, 3, 4)").collect()
    )
    assert language.filter_by_language_share(no_docs, model).collect() == []
