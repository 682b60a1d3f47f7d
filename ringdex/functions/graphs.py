"""Graph algorithms over the atoms and bonds of many structures at once.

`Graphs` holds the structures of one Arrow batch end to end, one array for each
property, so that a step is a few array operations for all of them. Atoms are
counted from 0 over the batch. 64-bit hashes equal those of Spark's xxhash64.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringdex.functions.smiles import DEFAULT_VALENCES, ELEMENTS

CODES = {symbol: i for i, symbol in enumerate(ELEMENTS)}  # an atom's `el`
H, C, N, O, S, P = (CODES[symbol] for symbol in "HCNOSP")
MOST_BONDS = np.array([max(DEFAULT_VALENCES.get(symbol, [0])) for symbol in ELEMENTS])
BLOCK = 1 << 13
TRIAL_ATOMS = 1 << 18  # atoms that may be refined at once when neighbours are set apart

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                                  0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
_BITS = [np.uint64(i) for i in range(64)]
SEED, _LONG = np.uint64(42), _P5 + np.uint64(8)


def _rotate(x, bits: int):
    return (x << _BITS[bits]) | (x >> _BITS[64 - bits])


def _finish(h):
    h ^= h >> _BITS[33]
    h *= _P2
    h ^= h >> _BITS[29]
    h *= _P3
    h ^= h >> _BITS[32]
    return h


def hash_long(values, seed=SEED):
    """xxhash64 of long values; a further column takes the hash so far as its seed."""
    values = np.atleast_1d(values).astype(np.int64, copy=False).view(np.uint64)
    if len(values) > 2 * BLOCK:  # arrays that fit in a processor's cache are several times faster
        return np.concatenate([hash_long(values[i:i + BLOCK], seed[i:i + BLOCK] if np.ndim(seed) else seed)
                               for i in range(0, len(values), BLOCK)])
    h = _rotate(values * _P2, 31)
    h *= _P1
    h ^= seed + _LONG
    h = _rotate(h, 27)
    h *= _P1
    h += _P4
    return _finish(h)


def hash_int(values, seed=SEED):
    h = (seed + _P5 + np.uint64(4)) ^ ((np.atleast_1d(values).astype(np.int64).view(np.uint64) & np.uint64(0xFFFFFFFF)) * _P1)
    return _finish(_rotate(h, 23) * _P2 + _P3)


_SIZES = np.array([len(symbol) for symbol in ELEMENTS], np.uint64)
_LETTERS = np.array([[ord(letter) for letter in symbol.ljust(2)] for symbol in ELEMENTS], np.uint64)


def hash_symbol(codes, seed=SEED):
    """xxhash64 of element symbols."""
    size, letters = _SIZES[codes], _LETTERS[codes]
    h = _rotate((seed + _P5 + size) ^ (letters[:, 0] * _P5), 11) * _P1
    return _finish(np.where(size > 1, _rotate(h ^ (letters[:, 1] * _P5), 11) * _P1, h))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of every range, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _classes(labels: np.ndarray, of: np.ndarray, count: int) -> np.ndarray:
    """The number of different labels in each of `count` structures; 44 bits of a label tell it from others."""
    keys = (of.astype(np.uint64) << np.uint64(44)) | (labels >> np.uint64(20))
    keys.sort()
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[fresh] >> np.uint64(44)).view(np.int64), minlength=count)


def _sort_rows(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Sort the values of every row in place. A later column holds no more rows than the one before."""
    ends = [len(column) for column in columns] + [0]
    for d in range(len(columns), 4, -1):
        if ends[d] < ends[d - 1]:
            rows = slice(ends[d], ends[d - 1])
            for column, values in zip(columns, np.sort([column[rows] for column in columns[:d]], axis=0)):
                column[rows] = values
    few = ends[4] if len(columns) > 4 else 0  # the rows from here on have up to four values
    for i in range(1, min(len(columns), 4)):
        for j in range(i, 0, -1):
            one, other = columns[j - 1][few:ends[i]], columns[j][few:ends[i]]
            one[:], other[:] = np.minimum(one, other), np.maximum(one, other)
    return columns


class Graphs:
    def __init__(self, n: np.ndarray, m: np.ndarray, atoms: dict, bonds: dict):
        """`n` and `m` count each structure's atoms and bonds; a bond's a, b and f count from 0 over the batch."""
        self.n, self.m, self.atoms, self.bonds = n, m, atoms, bonds
        self.start = np.cumsum(n) - n
        self.of = np.repeat(np.arange(len(n)), n)  # each atom's structure
        a, b = bonds["a"], bonds["b"]
        # Both directions of every bond, by atom and then in the order of the bonds.
        src, dst = np.stack([a, b], 1).ravel(), np.stack([b, a], 1).ravel()
        bond = np.repeat(np.arange(len(a)), 2)
        place = np.stack([bonds["pa"], bonds["pb"]], 1).ravel()
        keep = np.ones(len(src), bool)
        keep[1::2] = a != b
        order = np.flatnonzero(keep)[np.argsort(src[keep], kind="stable")]
        self.src, self.dst, self.bond, self.place = src[order], dst[order], bond[order], place[order]
        self.degree = np.bincount(self.src, minlength=len(self.of))
        self.first = np.cumsum(self.degree) - self.degree

    def take(self, which: np.ndarray) -> Graphs:
        """The structures numbered `which`, in that order; a structure may be taken more than once."""
        n, m = self.n[which], self.m[which]
        at, bd = ranges(self.start[which], n), ranges((np.cumsum(self.m) - self.m)[which], m)
        shift = np.repeat(np.cumsum(n) - n - self.start[which], m)
        bonds = {k: v[bd] + shift if k in "abf" else v[bd] for k, v in self.bonds.items()}
        return Graphs(n, m, {k: v[at] for k, v in self.atoms.items()}, bonds)

    def keep(self, flags: np.ndarray) -> Graphs:
        """Only the flagged atoms and the bonds between them."""
        a, b = self.bonds["a"], self.bonds["b"]
        new, bd = np.cumsum(flags) - 1, flags[a] & flags[b]
        bonds = {k: new[v[bd]] if k in "abf" else v[bd] for k, v in self.bonds.items()}
        count = len(self.n)
        return Graphs(np.bincount(self.of[flags], minlength=count), np.bincount(self.of[a[bd]], minlength=count),
                      {k: v[flags] for k, v in self.atoms.items()}, bonds)

    def any(self, flags: np.ndarray) -> np.ndarray:
        """Per structure: is any of its atoms flagged."""
        return np.bincount(self.of[flags], minlength=len(self.n)) > 0

    def near(self, flags: np.ndarray) -> np.ndarray:
        """Per atom: how many of its neighbours are flagged."""
        return np.bincount(self.src[flags[self.dst]], minlength=len(self.of))

    def valence_sums(self) -> np.ndarray:
        """Per atom the bonds' contributions: single and aromatic 1, double 2, triple 3."""
        return np.bincount(self.src, self.weight()[self.bond], len(self.of)).astype(np.int64)

    def weight(self) -> np.ndarray:
        o = self.bonds["o"]
        return np.where((o == 2) | (o == 3), o, 1)

    def components(self, bonds: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Per atom the first atom of its component, where only the given bonds join."""
        label, a, b = np.arange(len(self.of)), self.bonds["a"][bonds], self.bonds["b"][bonds]
        while True:
            one, two = label[a], label[b]
            apart = one != two
            if not apart.any():
                return label
            a, b, one, two = a[apart], b[apart], one[apart], two[apart]
            np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
            while (label[label] != label).any():
                label = label[label]

    def rings(self) -> tuple[np.ndarray, np.ndarray]:
        """Per bond: does it lie on a cycle; per atom: the first atom of its ring system, -1 outside rings.

        Bonds outside a breadth-first tree close cycles with the path between their ends.
        """
        count = len(self.of)
        level, parent = np.full(count, -1), np.full(count, -1)
        reached = np.flatnonzero(self.components() == np.arange(count))
        depth = 0
        while len(reached):
            level[reached] = depth
            edges = ranges(self.first[reached], self.degree[reached])
            edges = edges[level[self.dst[edges]] < 0]
            new = self.dst[edges]
            parent[new] = self.src[edges]
            reached, depth = new[parent[new] == self.src[edges]], depth + 1
        a, b = self.bonds["a"], self.bonds["b"]
        tree = (parent[a] == b) | (parent[b] == a)
        u, v, left = a[~tree], b[~tree], np.zeros(count, bool)
        while (apart := u != v).any():
            u, v = u[apart], v[apart]
            deeper = level[u] >= level[v]
            u, v = np.where(deeper, u, v), np.where(deeper, v, u)
            left[u] = True
            u = parent[u]
        ring = ~tree | left[np.where(parent[a] == b, a, b)]
        system = np.full(count, -1)
        inside = np.concatenate([a[ring], b[ring]])
        system[inside] = self.components(ring)[inside]
        return ring, system

    # Labels and keys -------------------------------------------------------

    def refine(self, labels: np.ndarray) -> np.ndarray:
        """Labels after the last round that told more atoms of the structure apart.

        A round hashes each atom's label with its neighbours' sorted labels.
        """
        labels = labels.copy()
        # By falling degree, so that the atoms with an i-th neighbour come first.
        atoms = np.argsort(-self.degree, kind="stable")
        degree, size = self.degree[atoms], self.n
        beside = [self.dst[self.first[atoms[:k]] + i] for i, k in enumerate(np.searchsorted(-degree, -np.arange(degree.max(initial=0))).tolist())]
        of = self.of[atoms]
        count = _classes(labels[atoms], of, len(size))
        while (live := count < size).any():
            if not live.all():
                held = live[of]
                atoms, of, beside = atoms[held], (np.cumsum(live) - 1)[of[held]], [column[held[:len(column)]] for column in beside]
                size, count = size[live], count[live]
            new = hash_long(labels[atoms])
            for column in _sort_rows([labels[column].view(np.int64) for column in beside]):
                new[:len(column)] = hash_long(column, new[:len(column)])
            found = _classes(new, of, len(size))
            better = found > count
            if better.all():
                labels[atoms] = new
            else:
                held = better[of]
                labels[atoms[held]] = new[held]
            count = np.where(better, found, size)
        return labels

    def _around(self, i: int) -> slice:
        return slice(self.first[i], self.first[i] + self.degree[i])

    def tetrahedral(self, labels: np.ndarray, centres: np.ndarray | None = None) -> np.ndarray:
        """Per atom 0, or 1/2 from the written mark and the order of the neighbours' labels."""
        codes, ranks = np.zeros(len(self.of), np.int64), labels.view(np.int64)
        for i in np.flatnonzero(self.atoms["chi"]) if centres is None else centres:
            e = self._around(i)
            placed = list(zip(self.place[e].tolist(), ranks[self.dst[e]].tolist()))
            if self.atoms["h"][i] > 0:
                placed.append((0, -1))
            order = [label for _, label in sorted(placed)]
            if len(order) > 2 and len(set(order)) == len(order):
                turns = sum(y < x for k, x in enumerate(order) for y in order[k + 1:])
                codes[i] = 1 if (self.atoms["chi"][i] + turns) % 2 else 2
        return codes

    def double_bonds(self, labels: np.ndarray) -> np.ndarray:
        """Per atom the codes of its double bonds, from / and \\ marks relative to the top-ranked neighbours."""
        ranks, (a, b, o, d, f) = labels.view(np.int64), (self.bonds[k] for k in "abodf")
        marked = self.any(np.isin(np.arange(len(self.of)), a[d > 0]))
        found = {}

        def side(atom: int, other: int, left: bool) -> int | None:
            e = self._around(atom)
            beside = [(j, x) for j, x in zip(self.dst[e].tolist(), self.bond[e].tolist()) if j != other]
            directed = [(j, x) for j, x in beside if d[x] > 0 and o[x] != 2]
            rank = [ranks[j] for j, _ in beside]
            if not directed or len(set(rank)) < len(rank):
                return None
            j, x = directed[0]
            mark = 3 - d[x] if (f[x] == atom) == left else d[x]
            return mark if ranks[j] == max(rank) else 3 - mark

        for x in np.flatnonzero((o == 2) & marked[self.of[a]]).tolist():
            left, right = side(a[x], b[x], True), side(b[x], a[x], False)
            if left is not None and right is not None:
                for atom in {int(a[x]), int(b[x])}:
                    found.setdefault(atom, []).append(1 if left == right else 2)
        codes = np.zeros(len(self.of), np.int64)
        for atom, several in found.items():
            for c in sorted(several):
                codes[atom] = codes[atom] * 3 + c
        return codes

    def tied_centres(self, labels: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Codes for tetrahedral marks whose neighbours tie, as across a ring: how such centres stand to each other.

        Each neighbour of a tied centre is set apart in turn, which breaks the tie.
        Two centres are on the same or on opposite sides if their codes agree, or
        differ, in most of these trials; a mark that means nothing does neither.
        """
        codes, tied = codes.copy(), np.flatnonzero((self.atoms["chi"] > 0) & (codes == 0))
        several = np.bincount(self.of[tied], minlength=len(self.n)) > 1
        centres = {}
        for c in tied[several[self.of[tied]]].tolist():
            centres.setdefault(int(self.of[c]), []).append(c)
        trials = [(g, u) for g, cs in centres.items() for u in sorted({u for c in cs for u in self.dst[self._around(c)].tolist()})]
        sides = {g: np.zeros((len(cs), len(cs)), np.int64) for g, cs in centres.items()}
        while trials:
            room = np.cumsum([self.n[g] for g, _ in trials])
            now = trials[:max(1, int(np.searchsorted(room, TRIAL_ATOMS)))]
            trials = trials[len(now):]
            copies = self.take(np.array([g for g, _ in now]))
            apart = labels[ranges(self.start[[g for g, _ in now]], copies.n)]
            shift = [int(s - self.start[g]) for (g, _), s in zip(now, copies.start)]
            chosen = np.array([u + s for (_, u), s in zip(now, shift)])
            apart[chosen] = hash_int(1, hash_long(apart[chosen]))
            here = [np.array(centres[g]) + s for (g, _), s in zip(now, shift)]
            found = copies.tetrahedral(copies.refine(apart), np.concatenate(here))
            for (g, _), at in zip(now, here):
                t = found[at]
                sides[g] += np.where((t[:, None] == 0) | (t == 0), 0, np.where(t[:, None] == t, 1, -1))
        ranks = labels.view(np.int64)
        for g, cs in centres.items():
            for i, c in enumerate(cs):
                beside = sorted((int(ranks[d]), int(s)) for j, (d, s) in enumerate(zip(cs, np.sign(sides[g][i]))) if s and j != i)
                if beside:
                    h = SEED
                    for label, s in beside:
                        h = hash_long(np.array([s], float).view(np.int64), hash_long(np.array([label]), h))
                    codes[c] = 3 + int(h.view(np.int64)[0]) % 1000000007
        return codes

    def digests(self, before: list[str], labels: np.ndarray) -> list[str]:
        """Per structure a key of its sorted labels and the key of the layer before."""
        ranks = labels.view(np.int64).copy()
        for n in np.unique(self.n).tolist():  # structures of one size are the rows of a table
            rows = self.start[self.n == n][:, None] + np.arange(n)
            ranks[rows] = np.sort(ranks[rows], axis=1)
        offsets = pa.array(np.append(self.start, len(ranks)), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(ranks).cast(pa.string())), ",").to_pylist()
        return [sha256(f"{key}|{text}".encode()).hexdigest()[:16] for key, text in zip(before, joined)]

    def keys(self) -> tuple[list[list[str]], np.ndarray]:
        """The four layered keys of every structure, and the atoms' labels of the finest layer."""
        at, size = self.atoms, len(self.of)
        ring, system = self.rings()
        on_ring = np.bincount(self.bonds["a"][ring], minlength=size) + np.bincount(self.bonds["b"][ring], minlength=size)
        in_system = np.where(system < 0, 0, np.bincount(system[system >= 0], minlength=size)[system])
        component = self.components()
        seed = hash_int(np.bincount(component, minlength=size)[component], hash_int(in_system, hash_int(on_ring, hash_int(self.degree))))
        one = self.digests([""] * len(self.n), self.refine(seed))
        seed = hash_symbol(at["el"], hash_long(seed))
        two = self.digests(one, self.refine(seed))
        seed = hash_int(at["chg"], hash_int(at["h"], hash_long(seed)))
        labels = self.refine(seed)
        three = self.digests(two, labels)
        # Neighbours that differ in isotopes only are ranked by them.
        marked = self.any(at["iso"] > 0)
        if marked.any():
            here, part = marked[self.of], self.take(np.flatnonzero(marked))
            labels[here] = part.refine(hash_int(part.atoms["iso"], hash_long(labels[here])))
        centres = self.tied_centres(labels, self.tetrahedral(labels))
        labels = self.refine(hash_int(self.double_bonds(labels), hash_long(centres, hash_int(at["iso"], hash_long(seed)))))
        return [one, two, three, self.digests(three, labels)], labels

    # Changes to structures -------------------------------------------------

    def fold_hydrogens(self) -> tuple[Graphs, np.ndarray]:
        """Ordinary explicit hydrogens as counts of their neighbours, and which atoms are left.

        A folded hydrogen moves to the place of an implicit one in its neighbour's
        order; the tetrahedral mark turns over when it passes an odd number of others.
        """
        at = self.atoms
        h = at["el"] == H
        written = np.zeros(len(h), np.int64)
        np.maximum.at(written, self.src[h[self.dst]], self.place[h[self.dst]])
        passed = np.bincount(self.src[(self.place > 0) & (self.place < written[self.src])], minlength=len(h))
        chi = np.where((at["chi"] > 0) & (passed % 2 == 1), 3 - at["chi"], at["chi"])
        kept = ~(h & (at["chg"] == 0) & (at["iso"] == 0) & (self.degree == 1) & (self.near(~h) > 0))
        out = Graphs(self.n, self.m, at | {"chi": chi, "h": at["h"] + self.near(~kept)}, self.bonds)
        return out.keep(kept), kept

    def main_components(self) -> np.ndarray:
        """Which atoms belong to the component with most heavy atoms; ties are settled by what the components are."""
        label = self.components()
        size = np.bincount(label, self.atoms["el"] != H, len(label)).astype(np.int64)
        tops = np.flatnonzero(label == np.arange(len(label)))
        most = np.zeros(len(self.n), np.int64)
        np.maximum.at(most, self.of[tops], size[tops])
        tops = tops[size[tops] == most[self.of[tops]]]
        main = np.zeros(len(self.n), np.int64)
        main[self.of[tops[::-1]]] = tops[::-1]
        for g in np.flatnonzero(np.bincount(self.of[tops], minlength=len(self.n)) > 1):
            one = self.take(np.array([g]))
            at = one.atoms
            marks = one.refine(hash_int(at["iso"], hash_int(at["chg"], hash_int(at["h"], hash_symbol(at["el"])))))
            marks = hash_int(one.double_bonds(marks), hash_int(one.tetrahedral(marks), hash_long(marks))).view(np.int64)
            codes = {}
            for top in tops[self.of[tops] == g]:
                h = np.array([SEED])
                for mark in np.sort(marks[label[self.start[g]:self.start[g] + self.n[g]] == top]):
                    h = hash_long(np.array([mark]), h)
                codes[int(top)] = int(h.view(np.int64)[0])
            main[g] = max(codes, key=lambda top: (codes[top], -top))
        return label == main[self.of]

    def standardized(self) -> tuple[Graphs, np.ndarray, np.ndarray]:
        """Standardized structures, which atoms they keep, and for which structures that worked.

        Where an atom would exceed its largest default valence the structure stays as given.
        """
        kept = self.main_components()
        part = self.keep(kept)
        at = part.atoms
        balanced = part.near((at["chg"] > 0) & (at["h"] == 0)) > 0
        less = (at["el"] == N) & (at["chg"] == 1) & (at["h"] > 0)
        more = np.isin(at["el"], [O, N, S]) & (at["chg"] == -1) & ~balanced
        part.atoms = at = at | {"chg": np.where(less | more, 0, at["chg"]), "h": at["h"] + more - less}
        most = MOST_BONDS[at["el"]]
        room = most + np.where(np.isin(at["el"], [N, O, P, S]), at["chg"], -np.abs(at["chg"]))
        ok = ~part.any((most > 0) & (part.valence_sums() + at["h"] > room))
        if ok.all():
            return part, kept, ok
        kept = kept | ~ok[self.of]
        out = self.keep(kept)
        for k in ("chg", "h"):
            out.atoms[k][ok[out.of]] = at[k][ok[part.of]]
        return out, kept, ok

    def prune(self, kept: np.ndarray, fixed: np.ndarray) -> np.ndarray:
        """Kept atoms without those that are not fixed and have less than two kept neighbours, end by end."""
        kept, count = kept.copy(), self.near(kept)
        ends = np.flatnonzero(kept & ~fixed & (count < 2))
        while len(ends):
            kept[ends] = False
            beside = self.dst[ranges(self.first[ends], self.degree[ends])]
            np.subtract.at(count, beside, 1)
            beside = np.unique(beside)
            ends = beside[kept[beside] & ~fixed[beside] & (count[beside] < 2)]
        return kept
