"""Face and base cell lookup tables for the H3 grid system, derived from its underlying icosahedron.

Each face has a hexagonal lattice, where point (a, b) is the complex number a + b * OMEGA. At resolution 0, the
face's vertices are at 2, 2 * OMEGA and 2 * OMEGA^2, and the lattice points are the base cells.
"""

import cmath
import math
from functools import cache
from itertools import product

import numpy as np

OMEGA = cmath.rect(1, math.tau / 3)
# The six unit offsets (a, b) on a lattice, in anticlockwise order. A direction is an index into this tuple.
NEIGHBOUR_OFFSETS = ((1, 0), (1, 1), (0, 1), (-1, 0), (-1, -1), (0, -1))

# H3's twenty faces in order: latitude and longitude of the centre, and azimuth of the first axis, in radians.
_FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# Base cells on an edge or vertex span several faces. H3 defines their index digits relative to these home faces.
_EDGE_CELL_HOME_FACES = {
    1: 2,
    5: 1,
    11: 1,
    13: 3,
    19: 2,
    22: 0,
    28: 4,
    30: 0,
    35: 11,
    39: 6,
    40: 7,
    43: 3,
    52: 10,
    53: 4,
    54: 12,
    67: 5,
    68: 16,
    69: 8,
    78: 15,
    81: 14,
    82: 13,
    86: 9,
    91: 17,
    93: 16,
    99: 17,
    102: 19,
    108: 15,
    110: 18,
    116: 18,
    120: 19,
}
_PENTAGON_HOME_FACES = {
    4: 0,
    14: 11,
    24: 10,
    38: 12,
    49: 14,
    58: 13,
    63: 6,
    72: 7,
    83: 5,
    97: 8,
    107: 9,
    117: 19,
}

# Base cell spacing on a face tangent to the unit sphere, which is also the distance from the face centre to its edges.
BASE_STEP = (3 - math.sqrt(5)) / 2
_ON_FACE_COORDS = ((0, 0), *NEIGHBOUR_OFFSETS, (2, 0), (0, 2), (-2, -2))
_OFF_FACE_COORDS = ((2, 1), (1, 2), (-1, 1), (-2, -1), (-1, -2), (1, -1))


def refinement(resolution: int) -> tuple[int, int]:
    """Return the factor (a, b) mapping the previous resolution's lattice to this one: a rotation and sqrt(7) scale."""
    return (2, -1) if resolution % 2 else (3, 1)


def lattice_scale(resolution: int) -> complex:
    """Return the factor that converts face plane coordinates, in sphere radii, to this resolution's lattice."""
    return (
        math.prod(a + b * OMEGA for a, b in map(refinement, range(1, resolution + 1)))
        / BASE_STEP
    )


@cache
def face_frames() -> np.ndarray:
    """Return an orthonormal basis per face: its centre, its first axis, and that axis rotated 90 degrees left."""
    frames = []
    for lat, lon, azimuth in _FACES:
        centre = np.array(
            [
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            ]
        )
        east = np.array([-math.sin(lon), math.cos(lon), 0])
        axis = math.cos(azimuth) * np.cross(centre, east) + math.sin(azimuth) * east
        frames.append([centre, axis, np.cross(centre, axis)])
    return np.array(frames)


@cache
def base_cells() -> list[tuple[int, int, int, int, int, int | None]]:
    """Return (face, a, b, base_cell, turns, inward) for the sixteen base cells that overlap each face.

    For a hexagon, `turns` is the number of 60-degree rotations that map a direction to the home face. For a pentagon,
    it is the number of faces anticlockwise from the home face, and `inward` is the direction to the face centre.
    """
    frames = face_frames()
    cells_by_z = {
        round(point[2], 7): (point, face)
        for face, frame in enumerate(frames)
        for point in (_base_point(frame, a, b) for a, b in _ON_FACE_COORDS)
    }
    # H3 numbers its base cells from north to south.
    centres, faces = zip(*(cells_by_z[z] for z in sorted(cells_by_z, reverse=True)))
    rows = []
    for (face, frame), (a, b) in product(
        enumerate(frames), _ON_FACE_COORDS + _OFF_FACE_COORDS
    ):
        cell = int(np.argmax(np.array(centres) @ _base_point(frame, a, b)))
        if cell in _PENTAGON_HOME_FACES:
            face_offset = 5 * _angle_in_turns(
                centres[cell], frames[_PENTAGON_HOME_FACES[cell]][0], frame[0]
            )
            rows.append(
                (
                    face,
                    a,
                    b,
                    cell,
                    round(face_offset) % 5,
                    NEIGHBOUR_OFFSETS.index((-a // 2, -b // 2)),
                )
            )
        else:
            rotations = 6 * _angle_in_turns(
                centres[cell],
                frames[_EDGE_CELL_HOME_FACES.get(cell, faces[cell])][1],
                frame[1],
            )
            rows.append((face, a, b, cell, round(rotations) % 6, None))
    return rows


def _base_point(frame: np.ndarray, a: int, b: int) -> np.ndarray:
    offset = (a + b * OMEGA) * BASE_STEP
    point = np.array([1, offset.real, offset.imag]) @ frame
    return point / np.linalg.norm(point)


def _angle_in_turns(axis: np.ndarray, start: np.ndarray, end: np.ndarray) -> float:
    """Return the anticlockwise angle from `start` to `end` about the unit vector `axis`, in full turns."""
    return (
        math.atan2(
            np.cross(start, end) @ axis, start @ end - (start @ axis) * (end @ axis)
        )
        / math.tau
    )
