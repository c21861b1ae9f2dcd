"""NumPy helpers for processing raster blocks as images. Each call handles one block or one bounded region."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_images(
    pixels: pa.Array, widths: pa.Array, nodata: int = 0
) -> Iterator[np.ndarray | None]:
    """Yield each row-major pixel list as a 2-D array, filling nulls with `nodata`. A null list yields None."""
    for pixel_list, width in zip(pixels, widths.to_pylist()):
        if not pixel_list.is_valid:
            yield None
            continue
        values = pixel_list.values
        yield (
            values.fill_null(nodata) if values.null_count else values
        ).to_numpy().reshape(-1, width)


def to_pixel_lists(images: Iterable[np.ndarray | None]) -> pa.Array:
    flattened = [
        None if image is None else image.astype(np.int32).ravel() for image in images
    ]
    return pa.array(flattened, pa.list_(pa.int32()))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def connected_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to num_nodes - 1 with the lowest node in their component, given undirected edges src[i]-dst[i]."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent
