"""Short codes for vectors: each part is replaced by the number of its nearest codebook entry.

Components are whole numbers, and a batch of vectors holds far fewer different
ones in each dimension than it has rows. So vectors are packed once into
dictionaries: the different values of every dimension, and for every vector the
place of its values there. For a codebook, the squared differences of every such
value to all entries are tabulated, and the distances of a part are sums of
gathered table rows. All arithmetic is exact in 64 bits, so codes and codebooks do
not depend on how the vectors are stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from millrace.session import materialize

#: Components are held within this, so that squares and their sums stay exact.
LARGEST = 1 << 27
_PACK = 1 << 16


def whole_components(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down and held within ``LARGEST``.

    Null for a vector that is null or holds a null or non-finite component.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    bound = float(LARGEST)
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-bound), F.least(F.lit(bound), x.cast("double") * scale))))
    return F.when(usable, scaled)


def _pack(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Up to 65,536 vectors a row: the rest of their columns, the values of each dimension and the places in them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PACK):
                part = batch.slice(start, _PACK)
                rows = part.column("components").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, dimensions)
                found = [np.unique(column, return_inverse=True) for column in rows.T]
                values = np.concatenate([different for different, _ in found]).astype(np.int32)
                places = np.stack([place for _, place in found]).astype(np.uint16)
                sizes = [len(different) for different, _ in found]
                kept = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), pa.concat_arrays([part.column("kept")]))
                yield pa.RecordBatch.from_arrays(
                    [kept, pa.array([values.tobytes()]), pa.array([sizes], pa.list_(pa.int64())), pa.array([places.tobytes()])],
                    ["kept", "values", "sizes", "places"],
                )

    schema = StructType([
        StructField("kept", ArrayType(vectors.schema["kept"].dataType)),
        StructField("values", BinaryType()),
        StructField("sizes", ArrayType(LongType())),
        StructField("places", BinaryType()),
    ])
    return vectors.select("kept", "components").mapInArrow(pack, schema)


def _unpack(row: dict) -> tuple[list[np.ndarray], np.ndarray]:
    """The different values of each dimension and, for each dimension, the place of every vector's value."""
    values = np.split(np.frombuffer(row["values"], np.int32).astype(np.int64), np.cumsum(row["sizes"])[:-1])
    return values, np.frombuffer(row["places"], np.uint16).reshape(len(values), -1)


def nearest_entries(values: list[np.ndarray], places: np.ndarray, codebook: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """(vectors x parts) numbers of the nearest entries, and the squared distances to them; ties to the lower number."""
    count, width = places.shape[1], len(values) // parts
    codes, errors = np.empty((count, parts), np.int64), np.empty((count, parts), np.int64)
    for part in range(parts):
        distances = np.zeros((count, len(codebook)), np.int64)
        for dimension in range(part * width, (part + 1) * width):
            table = (values[dimension][:, None] - codebook[None, :, dimension]) ** 2
            distances += table[places[dimension]]
        codes[:, part] = distances.argmin(axis=1)
        errors[:, part] = distances.min(axis=1)
    return codes, errors


def _next_codebook(packs: DataFrame, codebook: np.ndarray, parts: int) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    entries, dimensions = codebook.shape
    width = dimensions // parts

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((dimensions, entries), np.int64), np.zeros((dimensions, entries), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                values, places = _unpack(row)
                codes, _ = nearest_entries(values, places, codebook, parts)
                for dimension in range(dimensions):
                    nearest = codes[:, dimension // width]
                    np.add.at(totals[dimension], nearest, values[dimension][places[dimension]])
                    counts[dimension] += np.bincount(nearest, minlength=entries)
        dimension, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) for column in (dimension, entry, totals[dimension, entry], counts[dimension, entry])],
            ["dimension", "entry", "total", "members"],
        )

    sums = (
        packs.select("values", "sizes", "places")
        .mapInArrow(add, "dimension long, entry long, total long, members long")
        .groupBy("dimension", "entry")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members"))
    )
    found = codebook.copy()
    for row in sums.collect():
        found[row.entry, row.dimension] = int(row.total) // row.members
    return found


def _codes(packs: DataFrame, codebook: np.ndarray, parts: int) -> DataFrame:
    """(kept, code, error) of every packed vector."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(batch.num_rows):
                row = batch.slice(start, 1)
                codes, errors = nearest_entries(*_unpack(row.select(["values", "sizes", "places"]).to_pylist()[0]), codebook, parts)
                texts = ["".join(f"{number:02x}" for number in code) for code in codes.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [row.column("kept").flatten(), pa.array(texts, pa.string()), pa.array(errors.sum(axis=1))], ["kept", "code", "error"]
                )

    schema = StructType([
        StructField("kept", packs.schema["kept"].dataType.elementType), StructField("code", StringType()), StructField("error", LongType()),
    ])
    return packs.mapInArrow(encode, schema)


def codebook_digest(codebook: np.ndarray, parts: int) -> str:
    """SHA-256 of all components as decimal text, joined by commas: part by part, entry by entry."""
    width = codebook.shape[1] // parts
    ordered = codebook.reshape(len(codebook), parts, width).transpose(1, 0, 2).ravel()
    return hashlib.sha256(",".join(map(str, ordered.tolist())).encode()).hexdigest()


def compress(
    embeddings: DataFrame, scale: int = 4096, parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """``embeddings`` with a code for every vector, and the codebook (entries x dimensions).

    The column ``embedding`` gives way to ``code`` (two hexadecimal digits for each
    part) and ``error`` (the squared distance to the codebook, in scaled units); other
    columns of these names are replaced. Vectors that are null or hold a null or
    non-finite component are left out.

    The codebook starts as the vectors of the smallest ``vec_id``s, vectors without one
    last, and is fitted to all vectors ``rounds`` times. It has fewer entries if
    there are fewer vectors. Vectors of another length than most have a null
    code and error. The usual length must be a multiple of ``parts``, and
    ``entries`` at most 256.
    """
    others = [F.col(f"`{name}`") for name in embeddings.columns if name not in ("embedding", "code", "error")]
    whole = embeddings.select(F.struct(*others).alias("kept"), whole_components(F.col("embedding"), scale).alias("components"))
    whole = whole.where(F.col("components").isNotNull())
    length = F.size("components")
    usual = whole.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    dimensions = usual.length if usual else 0
    if dimensions % parts:
        raise ValueError(f"vectors of {dimensions} components cannot be cut into {parts} equal parts")

    fitting = whole.where(length == dimensions)
    first = fitting.orderBy(F.asc_nulls_last("kept.vec_id"), "components").limit(entries).collect()
    codebook = np.array([row.components for row in first], dtype=np.int64).reshape(len(first), dimensions)
    coded = whole.where(length != dimensions).select("kept", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    if dimensions:
        packs = materialize(_pack(fitting, dimensions))
        for _ in range(rounds):
            codebook = _next_codebook(packs, codebook, parts)
        coded = _codes(packs, codebook, parts).union(coded)
    return coded.select("kept.*", "code", "error"), codebook


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding with its error, the error of its label and a digest of the codebook."""
    coded, codebook = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "label", "embedding"))
    coded = materialize(coded)
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebook, 8)).alias("codebooks_sha256")
    )
