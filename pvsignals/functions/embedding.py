"""Text embedders and the Arrow-batched UDF that applies them on executors.

An embedder is any object with a ``model_name`` and ``embed(texts) -> list of vectors``.
The offline stub, :func:`stub_vector`, has no semantics: it reads SHAKE-256 of the
model name, a NUL byte and the text as 384 little-endian uint32 values, maps each to
``v / 2**31 - 1`` and normalises the vector.  Equal texts give equal vectors, which is
all that bookkeeping, storage and ranking tests need.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

STUB_MODEL = "stub-shake256-v1"
DIM = 384


def stub_vector(model: str, text: str, dim: int = DIM) -> np.ndarray:
    """The unit vector that stands for a text under a model name; see the module's description."""
    stream = hashlib.shake_256(b"\0".join((model.encode(), text.encode())))
    vector = np.frombuffer(stream.digest(4 * dim), "<u4") / 2**31 - 1.0
    return vector / math.sqrt(sum(v * v for v in vector.tolist()))


def _stub_batches(dtype):
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for models, texts in batches:
            out = []
            for m, t in zip(models, texts):
                if m is None or t is None:
                    out.append(None)
                    continue
                out.append(stub_vector(m, t).astype(dtype))
            yield pd.Series(out, dtype=object)

    return run


_stub_udf = F.pandas_udf(_stub_batches(np.float32), ArrayType(FloatType()))
_stub_udf_double = F.pandas_udf(_stub_batches(np.float64), ArrayType(DoubleType()))


def stub_embedding(model: Column, text: Column, double: bool = False) -> Column:
    """The offline stub embedding of ``text`` under the model name ``model``: stored vectors
    are single precision; ``double`` keeps full precision, as query vectors do."""
    return (_stub_udf_double if double else _stub_udf)(model, text)


def model_embedding(embedder_factory, text: Column) -> Column:
    """Embed ``text`` with a user-supplied model.

    ``embedder_factory`` is a picklable zero-argument callable returning an embedder; it
    runs once per task on the executors, so a large model loads once per Python worker
    batch stream rather than once per row.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        embedder = embedder_factory()
        for texts in batches:
            mask = texts.notna()
            vectors = embedder.embed(texts[mask].tolist()) if mask.any() else []
            out = [None] * len(texts)
            for i, v in zip(np.flatnonzero(mask.to_numpy()), vectors):
                out[i] = np.asarray(v, dtype=np.float32)
            yield pd.Series(out, dtype=object)

    return F.pandas_udf(run, ArrayType(FloatType()))(text)
