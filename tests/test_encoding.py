import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from cardsieve.ml.dataset import Dataset
from cardsieve.ml.preprocessor import SCHEMES, Preprocessor
from cardsieve.names import CATEGORICAL, HISTORY_FEATURES, ROW_FEATURES, TARGET_ENCODED
from cardsieve.operators import encoding
from cardsieve.operators.encoding import LevelStats
from cardsieve.operators.out_of_fold import encode_out_of_fold
from cardsieve.operators.splits import filter_splits
from cardsieve.plans import datasets, splitting
from cardsieve.plans.inputs import load_clean_transactions, split_with_row_features
from cardsieve.session import overridden
from cardsieve.sources.scratch import materialize
from tests.checks import assert_same_rows, index_by_key, physical_plan, records


@pytest.fixture(scope="module")
def featured(spark, odd_dir):
    return materialize(split_with_row_features(load_clean_transactions(spark, odd_dir)))


@pytest.fixture(scope="module")
def train(featured):
    return filter_splits(featured, "train")


@pytest.fixture(scope="module")
def widest(featured):
    return Dataset.build(featured, "count+freq+target")


def feature_names(preprocessor):
    return [row.feature for row in sorted(preprocessor.catalog().collect())]


@pytest.mark.parametrize("scheme", SCHEMES)
def test_feature_vectors_match_catalog_order(featured, widest, scheme):
    dataset = widest.with_scheme(scheme)
    names = feature_names(dataset.preprocessor)
    dense_columns = dataset.preprocessor.dense_columns
    raw_by_id, encoded_by_id = (
        index_by_key(filter_splits(df, "test"), "row_id")
        for df in (featured, dataset.encoded)
    )
    assert any(row["merchant_slot"] is None for row in encoded_by_id.values())
    for row in dataset.matrix("test").collect():
        expected = {name: encoded_by_id[row.row_id][name] for name in dense_columns}
        expected |= {
            f"{name}_{raw_by_id[row.row_id][name]}": 1.0 for name in CATEGORICAL
        }
        assert row.features.toArray().tolist() == [
            expected.get(name, 0.0) for name in names
        ]


def test_feature_selection_keeps_only_selected_slots(widest):
    subset = widest.keeping([25, 0, 4])
    slots = [0, 4, 25]
    full_by_id = index_by_key(widest.matrix("test"), "row_id")
    assert (
        feature_names(subset.preprocessor)
        == np.array(feature_names(widest.preprocessor))[slots].tolist()
    )
    for row in subset.matrix("test").collect():
        assert (
            row.features.toArray()
            == full_by_id[row.row_id]["features"].toArray()[slots]
        ).all()


def test_training_rows_use_out_of_fold_target_encoding(spark, odd_dir, widest):
    expected_df = datasets.target_encoding_out_of_fold(spark, odd_dir).drop("fold")
    assert_same_rows(
        records(widest.rows("train").select(*expected_df.columns)), records(expected_df)
    )


def test_flipping_a_label_changes_encodings_only_in_other_folds(train):
    flipped_id = train.agg(F.max("row_id")).first()[0]
    flipped_df = train.withColumn(
        "is_fraud", F.abs(col("is_fraud") - (col("row_id") == flipped_id).cast("int"))
    )
    before, after = (
        dict(
            encode_out_of_fold(df, LevelStats.fit(df, TARGET_ENCODED))
            .select("row_id", "state_target")
            .collect()
        )
        for df in (train, flipped_df)
    )
    assert all(
        (before[row_id] == after[row_id]) == (row_id % 5 == flipped_id % 5)
        for row_id in before
    )


def test_non_default_fallbacks_for_unseen_levels(featured, train):
    level_stats = LevelStats.fit(train, ["merchant"])
    singletons_df = train.groupBy("merchant").count().where("count = 1")
    encoded_df = encode_out_of_fold(
        train, level_stats, ["merchant"], overall_prior_if_absent=True
    )
    assert {
        row.merchant_target
        for row in encoded_df.join(singletons_df, "merchant").collect()
    } == {level_stats.prior}
    unseen_df = level_stats.encode(featured, unseen_as_commonest=False).where(
        "merchant_index IS NULL"
    )
    assert {row.merchant_freq for row in unseen_df.collect()} == {0.0}


def test_constant_and_all_null_features_are_not_scaled(train):
    preprocessor = Preprocessor.fit(
        train.withColumns({"amt": lit(0.1), "age": lit(None).cast("double")})
    )
    encoded_row = preprocessor.encode(train.withColumn("amt", lit(2.1))).first()
    assert (encoded_row.amt, encoded_row.age) == (2.0, 0.0)


def test_target_encoding_uses_provided_fold_assignment(spark, odd_dir):
    folds_df = splitting.random_folds(spark, odd_dir, folds=3)
    encoded_df = datasets.target_encoding_out_of_fold(
        spark, odd_dir, assignment=folds_df
    ).dropna()
    assert sorted(encoded_df.select("row_id", "fold").collect()) == sorted(
        folds_df.select("row_id", "fold").collect()
    )


def test_level_stats_over_broadcast_limit_use_salted_join(
    spark, featured, train, monkeypatch
):
    level_stats = LevelStats.fit(train, ["gender", "merchant"])
    expected = records(level_stats.encode(featured)), records(
        encode_out_of_fold(train, level_stats, ["gender"])
    )
    monkeypatch.setattr(encoding, "BROADCAST_LIMIT_BYTES", 0)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = level_stats.encode(featured)
        assert physical_plan(salted_df).count("SortMergeJoin") == 2
        assert_same_rows(records(salted_df), expected[0])
        assert_same_rows(
            records(encode_out_of_fold(train, level_stats, ["gender"])), expected[1]
        )


def test_saved_preprocessor_reproduces_saved_matrices(
    spark, odd_dir, featured, train, folder
):
    datasets.build_dataset(spark, odd_dir, folder.path)
    preprocessor = Preprocessor.load(folder / "preprocessor")
    saved, recomputed = (
        index_by_key(
            df.select("source", "row_id", "split", "is_fraud", "features"),
            "source",
            "row_id",
        )
        for df in (
            spark.read.parquet((folder / "matrices").path),
            preprocessor.assemble(preprocessor.encode(featured)),
        )
    )
    assert saved == recomputed
    known_merchants = [
        row.level for row in preprocessor.levels.known("merchant").collect()
    ]
    assert known_merchants == sorted({row.merchant for row in train.collect()})


def test_frozen_target_encoding_matches_saved_rates(spark, odd_dir, featured, folder):
    encoded_df = datasets.target_encoding_frozen(spark, odd_dir, folder.path).join(
        featured, ["source", "row_id"]
    )
    rates = index_by_key(
        spark.read.parquet((folder / "target_rates").path), "column_name", "level"
    )
    fallback = {"rate": rates["state", "QA"]["prior"]}
    for row in encoded_df.collect():
        assert (
            row.merchant_target
            == rates.get(("merchant", row.merchant), fallback)["rate"]
        )


def test_history_matrices_have_twenty_numeric_features(spark, odd_dir, folder):
    datasets.build_history_dataset(spark, odd_dir, folder.path)
    names = feature_names(Preprocessor.load(folder / "preprocessor"))
    assert names[:21] == [*ROW_FEATURES, *HISTORY_FEATURES, "category_freq"]
    assert spark.read.parquet((folder / "matrices").path).first().features.size == len(
        names
    )


def test_fit_rejects_unknown_scheme_and_missing_columns(train):
    with pytest.raises(ValueError, match="unknown encoding scheme"):
        Preprocessor.fit(train, "hashed")
    with pytest.raises(ValueError, match="needs the label"):
        Preprocessor.fit(train.drop("is_fraud"), "count+target")
    with pytest.raises(ValueError, match="card_txn_1h"):
        Preprocessor.fit(train, numeric=["amt", "card_txn_1h"])


def test_schemes_without_target_encoding_do_not_require_labels(train):
    unlabelled_df = train.drop("is_fraud")
    assert (
        Preprocessor.fit(unlabelled_df)
        .encode(unlabelled_df)
        .dropna(subset=["merchant_slot"])
        .count()
        == train.count()
    )


@pytest.mark.parametrize("step", [1, 2], ids=["all slots", "every other slot"])
def test_level_code_lookup_avoids_linear_search(spark, step):
    categorical_cols = {
        name: format_string("%03d", "id") if name == "merchant" else lit("x")
        for name in CATEGORICAL
    }
    df = spark.range(301).withColumns(
        {"amt": col("id") * 1.0, "is_fraud": lit(0), **categorical_cols}
    )
    preprocessor = Preprocessor.fit(df.where("id < 300"), numeric=["amt"])
    slots = [
        slot
        for slot, name in enumerate(feature_names(preprocessor))
        if name[-3:].isdigit()
    ][::step]
    matrix_df = (
        preprocessor.keeping(slots)
        .assemble(preprocessor.encode(df))
        .select("merchant_slot", "packed_features")
    )
    chunks = [slots[start : start + 127] for start in range(0, len(slots), 127)]
    codes_by_slot = dict(matrix_df.collect())
    assert len(codes_by_slot) == 301 and None in codes_by_slot
    for slot, codes in codes_by_slot.items():
        assert list(codes) == [
            chunk.index(slot) + 1 if slot in chunk else 0 for chunk in chunks
        ]
    assert "array_position" not in physical_plan(matrix_df)
