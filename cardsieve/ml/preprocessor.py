"""Scale and encode engineered features into a feature matrix. Statistics are fitted on training rows only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    concat_ws,
    from_json,
    get,
    lit,
    stddev_pop,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from cardsieve.functions.constants import literal_array, literal_map
from cardsieve.functions.numeric import has_variation
from cardsieve.names import CATEGORICAL, LABEL, ROW_FEATURES, TARGET_ENCODED
from cardsieve.operators.encoding import SMOOTHING, LevelStats
from cardsieve.operators.out_of_fold import encode_out_of_fold
from cardsieve.session import run_concurrently
from cardsieve.sources.folder import Folder
from cardsieve.sources.tables import require_columns, create_small_dataframe

FEATURES = "features"

# The same features with each group of up to 127 one-hot columns packed into one code column, where 0 means none is
# set. MLlib's trees scan every column of every row, so this representation makes them many times faster.
PACKED_FEATURES = "packed_features"
LEVELS_PER_CODE = 127
# A tree can split nominal codes into any two subsets, which overfits on high-cardinality columns. Codes for those
# columns are treated as numeric instead, where it takes two splits to isolate a level.
MAX_NOMINAL_LEVELS = 31

# The feature blocks that follow the numeric block in each encoding scheme, in vector order.
SCHEMES = {
    "count": ("one_hot",),
    "count+freq": ("freq", "one_hot"),
    "count+target": ("target", "one_hot"),
    "count+freq+target": ("freq", "target", "one_hot"),
    "target_only": ("target",),
}
DEFAULT_SCHEME = "count+freq"

_SETTINGS = ("scheme", "scales", "smoothing", "kept_slots")


@dataclass(frozen=True)
class Preprocessor:
    """Fitted feature transforms: `encode` produces scalar columns, and `assemble` combines them into vectors.

    `smoothing` maps each target-encoded column to its smoothing factor, in vector order.
    """

    scheme: str
    scales: Mapping[str, Sequence[float | None]]
    levels: LevelStats
    smoothing: Mapping[str, float]
    kept_slots: Sequence[int] | None = None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        scheme: str = DEFAULT_SCHEME,
        numeric: Sequence[str] = ROW_FEATURES,
        smoothing: float | Mapping[str, float] = SMOOTHING,
    ) -> Preprocessor:
        """Fit the scaling and category statistics. They can be reused for any scheme; see `with_scheme`.

        A scalar `smoothing` applies to the default target-encoded columns; a mapping also selects the columns.
        """
        if "target" in get_scheme_blocks(scheme) and LABEL not in train_df.columns:
            raise ValueError(f"the scheme {scheme!r} needs the label column {LABEL}")
        smoothing_by_column = _get_smoothing_by_column(smoothing)
        categorical = list(dict.fromkeys([*CATEGORICAL, *smoothing_by_column]))
        require_columns(train_df, [*numeric, *categorical])
        moments_df = train_df.agg(
            *[_compute_mean_and_std(col(name).cast("double")) for name in numeric]
        )
        (scales,), levels = run_concurrently(
            train_df.sparkSession,
            moments_df.collect,
            lambda: LevelStats.fit(train_df, categorical),
        )
        return cls(
            scheme, dict(zip(numeric, map(tuple, scales))), levels, smoothing_by_column
        )

    @classmethod
    def load(cls, folder: Folder) -> Preprocessor:
        settings = folder.read_json("preprocessor")
        return cls(
            levels=LevelStats.load(folder),
            smoothing=_get_smoothing_by_column(settings.pop("smoothing")),
            **settings,
        )

    def save(self, folder: Folder) -> None:
        run_concurrently(
            folder.spark,
            lambda: self.levels.save(folder),
            lambda: folder.write_table("features", self.catalog()),
        )
        folder.write_json(
            "preprocessor", {name: getattr(self, name) for name in _SETTINGS}
        )

    def with_scheme(self, scheme: str) -> Preprocessor:
        """Return a copy that uses another encoding scheme, without refitting."""
        get_scheme_blocks(scheme)
        return replace(self, scheme=scheme)

    def keeping(self, slots: Sequence[int]) -> Preprocessor:
        """Return a copy that selects only the given slots of the full feature vector, without refitting."""
        return replace(self, kept_slots=sorted(slots))

    def has_block(self, block: str) -> bool:
        return block in SCHEMES[self.scheme]

    @cached_property
    def dense_blocks(self) -> dict[str, str]:
        """The block name for each feature column that precedes the one-hot block, in vector order."""
        blocks = dict.fromkeys(self.scales, "numeric")
        for block, columns in (("freq", CATEGORICAL), ("target", self.smoothing)):
            if self.has_block(block):
                blocks |= {f"{name}_{block}": block for name in columns}
        return blocks

    @property
    def dense_columns(self) -> list[str]:
        return list(self.dense_blocks)

    @property
    def slot_columns(self) -> list[str]:
        """The columns that hold each categorical feature's active one-hot slot, or null for an unseen value."""
        return [f"{name}_slot" for name in self._level_counts]

    @property
    def width(self) -> int:
        if self.kept_slots is not None:
            return len(self.kept_slots)
        return len(self.dense_blocks) + sum(self._level_counts.values())

    def catalog(self) -> DataFrame:
        """Return the slot, block and name of each feature, plus its original `full_slot` if `kept_slots` is set."""
        dense_rows = [
            {"slot": slot, "block": block, "feature": name}
            for slot, (name, block) in enumerate(self.dense_blocks.items())
        ]
        catalog_df = create_small_dataframe(
            self.levels.table.sparkSession,
            dense_rows,
            "slot int, block string, feature string",
        )
        if self.has_block("one_hot"):
            name = concat_ws("_", "column_name", "level")
            catalog_df = catalog_df.union(
                self._one_hot_levels().select("slot", lit("one_hot"), name)
            )
        if self.kept_slots is None:
            return catalog_df
        new_slot = (
            array_position(literal_array(list(self.kept_slots), "int"), col("slot")) - 1
        )
        return catalog_df.withColumns(
            {"slot": new_slot.cast("int"), "full_slot": col("slot")}
        ).where("slot >= 0")

    def encode(self, df: DataFrame) -> DataFrame:
        """Standardise the numeric columns in place and add the encoded columns. Supports streaming DataFrames."""
        scaled = {
            name: zeroifnull((col(name) - mean) / std)
            for name, (mean, std) in self.scales.items()
        }
        slots = {
            f"{name}_slot": (col(f"{name}_index") + start).cast("int")
            for name, start in self._first_slots.items()
        }
        require_columns(df, [*self.scales, *self.levels.columns])
        encoded_df = self.levels.encode(df, self.smoothing).withColumns(scaled | slots)
        passthrough_columns = [name for name in df.columns if name not in scaled]
        return encoded_df.select(
            *passthrough_columns, *self.dense_columns, *self.slot_columns
        )

    def encode_training(self, train_df: DataFrame) -> DataFrame:
        """Encode the rows used for fitting, with out-of-fold target encoding."""
        encoded_df = self.encode(train_df)
        if not (self.has_block("target") and self.smoothing):
            return encoded_df
        smoothing = literal_map(self.smoothing)[col("column_name")]
        return encode_out_of_fold(
            encoded_df, self.levels, list(self.smoothing), smoothing
        ).select(*encoded_df.columns)

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add the sparse `features` vector and its packed form. Spark computes only the one that is read."""
        # An unseen value maps to an extra last index, which the encoder drops. Setting the cardinality
        # in the column metadata lets the encoder fit without scanning the data.
        indices = {
            f"_{name}_level": coalesce(
                col(f"{name}_slot") - self._first_slots[name], lit(count)
            ).alias(
                f"_{name}_level",
                metadata={"ml_attr": {"type": "nominal", "num_vals": count + 1}},
            )
            for name, count in self._level_counts.items()
            if count
        }
        vector_columns = [f"{name}_vector" for name in indices]
        indexed_df = encoded_df.select("*", *indices.values())
        if indices:
            indexed_df = (
                OneHotEncoder(inputCols=list(indices), outputCols=vector_columns)
                .fit(indexed_df)
                .transform(indexed_df)
            )
        return self._concatenate(indexed_df, vector_columns).drop(*indices)

    def assemble_blended(self, synthetic_df: DataFrame) -> DataFrame:
        """Assemble vectors for synthetic rows, whose `one_hot` column is an array of weighted entries."""
        if not self.has_block("one_hot"):
            return self._concatenate(synthetic_df, [])
        offset = len(self.dense_blocks)
        size = sum(self._level_counts.values())
        indices = transform("one_hot.slot", lambda slot: slot - offset)
        vector = _build_sparse_vector(size, indices, col("one_hot.value"))
        one_hot_vector = vector.alias("_one_hot", metadata=_build_vector_metadata(size))
        # Codes cannot be interpolated, so use the level with the larger weight, as a split at 0.5 would.
        dominant_slots = F.filter("one_hot", lambda entry: entry["value"] >= 0.5)[
            "slot"
        ]
        slots = {
            f"{name}_slot": _min_slot_at_least(dominant_slots, start)
            for name, start in self._first_slots.items()
        }
        return self._concatenate(
            synthetic_df.select("*", one_hot_vector).withColumns(slots), ["_one_hot"]
        )

    def unpack(self, packed_weights: np.ndarray) -> np.ndarray:
        """Distribute the weights of packed features over the unpacked features.

        A code column's weight is split among its levels in proportion to the label variance that each explains.
        """
        n_dense = len(self._kept(range(len(self.dense_blocks))))
        weights = [packed_weights[:n_dense]]
        if self._packed_slots:
            explained_variance = F.pow(
                col("n_fraud") - col("n_rows") * self.levels.prior, 2
            ) / col("n_rows")
            variance_by_slot = dict(
                self._one_hot_levels()
                .select("slot", explained_variance + 1e-12)
                .collect()
            )
            for weight, (_, slots) in zip(packed_weights[n_dense:], self._packed_slots):
                variances = np.array([variance_by_slot[slot] for slot in slots])
                weights.append(weight * variances / variances.sum())
        return np.concatenate(weights)

    def count_non_zero(self) -> Column:
        """Count the non-zero features in an encoded row."""
        non_zero_flags = [col(name) != 0 for name in self.dense_columns]
        non_zero_flags += [col(name).isNotNull() for name in self.slot_columns]
        return sum(flag.cast("int") for flag in non_zero_flags)

    @property
    def _level_counts(self) -> dict[str, int]:
        return {
            name: self.levels.columns[name].n_levels
            for name in CATEGORICAL
            if self.has_block("one_hot")
        }

    @property
    def _first_slots(self) -> dict[str, int]:
        counts = self._level_counts
        return dict(
            zip(counts, accumulate(counts.values(), initial=len(self.dense_blocks)))
        )

    @cached_property
    def _packed_slots(self) -> list[tuple[str, Sequence[int]]]:
        """The source categorical column and one-hot slots of each code column in the packed vector."""
        selected_slots = {
            name: self._kept(range(start, start + self._level_counts[name]))
            for name, start in self._first_slots.items()
        }
        return [
            (name, slots[start : start + LEVELS_PER_CODE])
            for name, slots in selected_slots.items()
            for start in range(0, len(slots), LEVELS_PER_CODE)
        ]

    def _kept(self, slots: range) -> Sequence[int]:
        return (
            slots
            if self.kept_slots is None
            else [slot for slot in self.kept_slots if slot in slots]
        )

    def _one_hot_levels(self) -> DataFrame:
        slot = (
            literal_map(self._first_slots)[col("column_name")] + col("level_index")
        ).cast("int")
        return self.levels.table.where(
            col("column_name").isin(*CATEGORICAL)
        ).withColumn("slot", slot)

    def _concatenate(self, df: DataFrame, vector_columns: Sequence[str]) -> DataFrame:
        output_column = FEATURES if self.kept_slots is None else "_all_features"
        assembled_df = VectorAssembler(
            inputCols=[*self.dense_columns, *vector_columns], outputCol=output_column
        ).transform(df)
        if self.kept_slots is not None:
            slicer = VectorSlicer(
                inputCol=output_column,
                outputCol=FEATURES,
                indices=list(self.kept_slots),
            )
            assembled_df = slicer.transform(assembled_df).drop(output_column)
        return (
            assembled_df.drop(*vector_columns)
            .withMetadata(FEATURES, _build_vector_metadata(self.width))
            .select("*", self._packed())
        )

    def _packed(self) -> Column:
        dense = [
            col(self.dense_columns[slot])
            for slot in self._kept(range(len(self.dense_blocks)))
        ]
        codes, nominal = [], []
        for index, (name, slots) in enumerate(self._packed_slots, len(dense)):
            codes.append(_lookup_slot_code(slots, col(f"{name}_slot")))
            if self._level_counts[name] <= MAX_NOMINAL_LEVELS:
                nominal.append({"idx": index, "num_vals": len(slots) + 1})
        attributes = {"num_attrs": len(dense) + len(codes)} | (
            {"attrs": {"nominal": nominal}} if nominal else {}
        )
        vector = array_to_vector(array(*dense, *codes).cast("array<double>"))
        return vector.alias(PACKED_FEATURES, metadata={"ml_attr": attributes})


def get_scheme_blocks(scheme: str) -> tuple[str, ...]:
    if scheme not in SCHEMES:
        raise ValueError(
            f"unknown encoding scheme {scheme!r}; choose from {', '.join(SCHEMES)}"
        )
    return SCHEMES[scheme]


def _get_smoothing_by_column(
    smoothing: float | Mapping[str, float],
) -> dict[str, float]:
    return (
        dict(smoothing)
        if isinstance(smoothing, Mapping)
        else dict.fromkeys(TARGET_ENCODED, smoothing)
    )


def _lookup_slot_code(slots: Sequence[int], slot: Column) -> Column:
    """Return the 1-based index of `slot` in ascending `slots`, or 0 if absent. A lookup table avoids a search."""
    codes = np.zeros(slots[-1] - slots[0] + 1, int)
    codes[np.subtract(slots, slots[0])] = np.arange(1, len(slots) + 1)
    return coalesce(get(literal_array(codes.tolist(), "int"), slot - slots[0]), lit(0))


def _min_slot_at_least(slots: Column, lower_bound: int) -> Column:
    return array_min(F.filter(slots, lambda slot: slot >= lower_bound))


def _compute_mean_and_std(value: Column) -> Column:
    """Return the mean and population standard deviation. For a constant column, return its value and 1."""
    return when(has_variation(value), array(avg(value), stddev_pop(value))).otherwise(
        array(F.min(value), lit(1.0))
    )


def _build_vector_metadata(size: int) -> dict:
    return {"ml_attr": {"num_attrs": size}}


def _build_sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector by parsing its storage format (type 0) with `from_json`, as no SQL function builds one."""
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]
