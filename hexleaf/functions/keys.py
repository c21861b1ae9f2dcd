"""SQL expressions for building and parsing object-store keys and scene ids."""

from hexleaf.functions.expressions import literal
from hexleaf.functions.spectral import BANDS

_BAND_KEY_PATTERN = literal(rf"\Abronze/scene_id=([^/]+)/({'|'.join(BANDS)})\.tif\z")
_TABLE_FILE_KEY_PATTERN = literal(r"(?s)\Asilver/tile=([^/]*)/(.*\.parquet)\z")


def band_key(scene_id: str, band: str) -> str:
    return f"concat('bronze/scene_id=', {scene_id}, '/', {band}, '.tif')"


def is_band_key(key: str) -> str:
    """Return a predicate that matches bronze band keys, excluding temporary, sidecar and nested files."""
    return (
        f"(startswith({key}, 'bronze/scene_id=') AND {key} RLIKE {_BAND_KEY_PATTERN})"
    )


def scene_id_from_key(key: str) -> str:
    return f"regexp_extract({key}, {_BAND_KEY_PATTERN}, 1)"


def band_from_key(key: str) -> str:
    return f"regexp_extract({key}, {_BAND_KEY_PATTERN}, 2)"


def is_table_file_key(key: str) -> str:
    return (
        f"(startswith({key}, 'silver/tile=') AND {key} RLIKE {_TABLE_FILE_KEY_PATTERN})"
    )


def tile_from_key(key: str) -> str:
    return f"regexp_extract({key}, {_TABLE_FILE_KEY_PATTERN}, 1)"


def file_path_from_key(key: str) -> str:
    return f"regexp_extract({key}, {_TABLE_FILE_KEY_PATTERN}, 2)"


def satellite(scene_id: str) -> str:
    return f"left({scene_id}, 3)"


def scene_month(scene_id: str, separator: str = "") -> str:
    """Extract the year and month from a scene id, or 'other'. Used to find a scene's partition from its id alone."""
    month = f"regexp_extract({scene_id}, '_(20[0-9][0-9][01][0-9])[0-3][0-9][_T]', 1)"
    return f"coalesce(nullif(overlay({month} PLACING '{separator}' FROM 5 FOR 0), '{separator}'), 'other')"


def scene_tile(scene_id: str) -> str:
    """Extract the tile from a scene id, or the whole id if absent. For data layout only; the manifest is authoritative."""
    return f"coalesce(nullif(split_part({scene_id}, '_', 2), ''), {scene_id})"


def scene_sort_key(scene_id: str) -> str:
    """Extract the scene id suffix that starts at its date. For data layout only, to cluster rows by month."""
    return f"substring_index({scene_id}, '_', -3)"
