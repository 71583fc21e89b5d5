"""Byte-level text helpers shared by the operators' Python workers.

Working on UTF-8 bytes keeps the rules exact: ``bytes.lower`` changes A-Z only
and ``bytes.split`` cuts at ASCII white space only (space, tab to carriage
return), whatever other Unicode spaces a text holds.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from opsight.session import fresh_dir

#: Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
LETTERS_AND_DIGITS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text; None stays None."""
    return texts.cast(pa.binary()).to_pylist()


def spaced_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased; none for None."""
    return text.lower().split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(LETTERS_AND_DIGITS).split() if text else []


def fold(id_col: str, folds: int) -> Column:
    """The fold a row falls in: crc32 of its id as text, modulo ``folds``.

    A null id counts as the empty text, which is fold 0.
    """
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def table(spark, data_dir: str, name: str):
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df, name: str):
    """``df`` written as Parquet in the shared work folder and read back.

    A lost executor then costs no recomputation, and every reader sees the same rows.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def hash_sample(df, by: str, rows: int, total: int):
    """About ``rows`` of ``total`` rows, chosen by a hash of ``by``; all of them if there are no more."""
    return df.where(F.pmod(F.xxhash64(F.col(by).cast("string")), F.lit(1 << 30)) < int(min(1, rows / max(total, 1)) * (1 << 30)))


def unused(df, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    while name.lower() in (column.lower() for column in df.columns):
        name = f"_{name}"
    return name
