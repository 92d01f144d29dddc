"""PNG images written by tasks, one file per group of pixel rows."""

from __future__ import annotations

import re
import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ..session import qualified


def colours(values: np.ndarray, stops: list[tuple[float, tuple[int, int, int]]]) -> np.ndarray:
    """Red, green and blue bytes of ``values`` by the rule of
    ``functions.geo.colour_ramp``, in one more dimension."""
    at, rgb = (np.array(x, dtype=float) for x in zip(*sorted(stops)))
    k = np.clip(np.searchsorted(at, values), 1, len(at) - 1)
    t = np.clip((values - at[k - 1]) / (at[k] - at[k - 1]), 0, 1)[..., None]
    return np.floor(rgb[k - 1] + (rgb[k] - rgb[k - 1]) * t + 0.5).astype(np.uint8)


def encode_png(rgba: np.ndarray) -> bytes:
    """PNG bytes for an ``(height, width, 4)`` uint8 RGBA array."""
    h, w, _ = rgba.shape
    raw = np.concatenate([np.zeros((h, 1), dtype=np.uint8), rgba.reshape(h, w * 4)], axis=1).tobytes()

    def chunk(kind: bytes, data: bytes) -> bytes:
        body = kind + data
        return struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, 6, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw, 6)) + chunk(b"IEND", b"")


def write_bytes(path: str, data: bytes) -> None:
    """Write to a full URI, as ``session.qualified`` gives it."""
    from pyarrow import fs

    if path.startswith("file:"):
        filesystem, inner = fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    else:  # Arrow knows Hadoop's s3a under the name s3
        filesystem, inner = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
    filesystem.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(inner) as out:
        out.write(data)


def write_png_per_group(pixels: DataFrame, keys: list[str], x: str, y: str, width: int | None, height: int | None,
                        folder: str, name: str = "image.png") -> DataFrame:
    """Write one PNG per group of ``keys`` (pixel columns ``x, y, r, g, b, a``)
    under ``folder/key=value/...``; returns ``keys, path, bytes`` per image.
    Without ``width`` or ``height``, an image ends at its last pixel.
    Each group holds one image's pixels, so a task never holds more."""
    folder = qualified(pixels.sparkSession, folder)
    schema = ", ".join(f"{k} {t}" for k, t in pixels.select(*keys).dtypes) + ", path string, bytes long"

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        xs, ys = pdf[x].to_numpy(int), pdf[y].to_numpy(int)
        img = np.zeros((height or ys.max() + 1, width or xs.max() + 1, 4), dtype=np.uint8)
        for i, c in enumerate(["r", "g", "b", "a"]):
            img[ys, xs, i] = pdf[c].to_numpy().astype(np.uint8)
        data = encode_png(img)
        sub = "/".join(f"{k}={pdf[k].iloc[0]}" for k in keys)
        path = f"{folder.rstrip('/')}/{sub}/{name}"
        write_bytes(path, data)
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row.update({"path": [path], "bytes": [len(data)]})
        return pd.DataFrame(row)

    return pixels.groupBy(*keys).applyInPandas(draw, schema)
