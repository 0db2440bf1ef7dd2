"""Lossless PNG files from pixel tables and back; the executors write and read one file per image.

Each image is encoded inside its own group (``applyInPandas`` by image id), so work is
spread over images; the file system is reached through ``pyarrow.fs`` and works for local,
mounted and object-store folders alike.
"""

from __future__ import annotations

import struct
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Functions shipped to Python workers are pickled with their code, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def encode_png(width: int, height: int, rgba: np.ndarray) -> bytes:
    """RGBA 8-bit PNG from a (height, width, 4) uint8 array."""
    raw = np.zeros((height, width * 4 + 1), dtype=np.uint8)
    raw[:, 1:] = rgba.reshape(height, width * 4)
    ihdr = struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0)
    return PNG_SIGNATURE + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(raw.tobytes(), 6)) + _chunk(b"IEND", b"")


def _filesystem(folder: str):
    """A pyarrow file system and path for a local path, a ``file:`` URI or a remote URI."""
    from urllib.parse import urlparse

    from pyarrow import fs as pafs

    if folder.startswith("file:"):
        return pafs.LocalFileSystem(), urlparse(folder).path
    if "://" in folder:
        return pafs.FileSystem.from_uri(folder)
    return pafs.LocalFileSystem(), folder


def _writer(folder: str, packed_col: str, layout: str):
    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        image_id = int(pdf["image_id"].iloc[0])
        width, height = int(pdf["x"].max()) + 1, int(pdf["y"].max()) + 1
        v = pdf[packed_col].to_numpy(dtype=np.int64) & 0xFFFFFFFF
        shifts = (24, 16, 8, 0) if layout == "rgba" else (16, 8, 0, 24)
        img = np.zeros((height, width, 4), dtype=np.uint8)
        ys, xs = pdf["y"].to_numpy(), pdf["x"].to_numpy()
        for i, s in enumerate(shifts):
            img[ys, xs, i] = (v >> s) & 255
        data = encode_png(width, height, img)
        filesystem, root = _filesystem(folder)
        filesystem.create_dir(root, recursive=True)
        path = f"{root}/{image_id}.png"
        with filesystem.open_output_stream(path) as out:
            out.write(data)
        return pd.DataFrame({"image_id": [image_id], "width": [width], "height": [height],
                             "path": [path], "n_bytes": [len(data)]})
    return write


def write_png_files(pixels: DataFrame, folder: str, packed_col: str = "rgba", layout: str = "rgba") -> DataFrame:
    """Write one PNG per image of a dense pixel table into ``folder``; returns one row per file."""
    schema = "image_id long, width int, height int, path string, n_bytes long"
    return (pixels.select("image_id", "x", "y", packed_col).groupBy("image_id")
            .applyInPandas(_writer(folder, packed_col, layout), schema))


def _pixel_rows(files):
    for batch in files:
        for f in batch.itertuples():
            stored = np.frombuffer(f.data, np.uint8).reshape(f.height, f.width, f.nChannels)
            img = np.full((f.height, f.width, 4), 255, np.uint8)
            img[:, :, :3] = stored[:, :, 2::-1] if f.nChannels > 1 else stored
            if f.nChannels == 4:
                img[:, :, 3] = stored[:, :, 3]
            y, x = np.indices(img.shape[:2], dtype=np.int32).reshape(2, -1)
            yield pd.DataFrame({"image_id": f.image_id, "x": x, "y": y, "rgba": img.view(">i4").ravel().astype(np.int32)})


def read_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(image_id, x, y, rgba)`` of every pixel of the image files in ``folder``; the last number in a file's name is its id.

    Reads PNG files of any kind, JPEG, GIF and BMP files.  Images without transparency are opaque, and so are grey
    ones.  Reading fails if a file is damaged or its name holds no number.
    """
    files = spark.read.format("image").load(folder).select("image.*")
    number = F.regexp_extract(F.url_decode(F.element_at(F.split("origin", "/"), -1)), r"(^-[0-9]+|[0-9]+)[^0-9]*$", 1)
    image_id = F.when(F.col("width") < 0, F.raise_error(F.concat(F.lit("not an image: "), "origin"))).otherwise(number.cast("long"))
    return (files.select(image_id.alias("image_id"), "height", "width", "nChannels", "data")
            .mapInPandas(_pixel_rows, "image_id long, x int, y int, rgba int"))
