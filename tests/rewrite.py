"""Write a SMILES text again with its atoms in random order: the same molecule in other words."""

from __future__ import annotations

import random

from tests.brute import parse_marks

FLIP = {"/": "\\", "\\": "/"}


def rewritten(text: str, rng: random.Random) -> str:
    """The molecule of `text` from a random atom on, with random branch order and ring labels."""
    atoms, bonds, around = parse_marks(text)  # around: neighbours of each atom as written, 0 for its hydrogen
    beside = {a: {} for a in range(1, len(atoms) + 1)}
    for a, b, symbol in bonds:
        beside[a][b], beside[b][a] = symbol, FLIP.get(symbol, symbol)
    order, parent, children, closures = {}, {}, {}, {a: [] for a in beside}

    def walk(atom):
        order[atom] = len(order)
        children[atom] = []
        for other in rng.sample(sorted(beside[atom]), len(beside[atom])):
            if other not in order:
                parent[other] = atom
                children[atom].append(other)
                walk(other)
            elif other != parent.get(atom) and atom not in closures[other]:
                closures[atom].append(other)
                closures[other].append(atom)

    labels, free = {}, list(range(99, 0, -1))

    def write(atom):
        rng.shuffle(closures[atom])
        rings = ""
        for other in closures[atom]:
            pair = frozenset((atom, other))
            if pair in labels:
                label, symbol = labels[pair]
                free.append(label)
                # A symbol may stand at either label, as seen from the atom there.
                symbol = "" if symbol else beside[atom][other]
            else:
                label, symbol = free.pop(), beside[atom][other] if rng.random() < 0.5 else ""
                labels[pair] = label, symbol
            rings += symbol + (f"%{label:02}" if label > 9 else str(label))
        mark = atoms[atom - 1]
        if "@" in mark:
            now = ([parent[atom]] if atom in parent else []) + ([0] if 0 in around[atom] else []) + closures[atom] + children[atom]
            places = [around[atom].index(x) for x in now]
            odd = sum(p > q for i, p in enumerate(places) for q in places[i + 1:]) % 2
            turned = ("@@" in mark) != bool(odd)
            mark = mark.replace("@@", "@").replace("@", "@@" if turned else "@")
        parts = [beside[atom][child] + write(child) for child in children[atom]]
        return mark + rings + "".join(f"({x})" for x in parts[:-1]) + "".join(parts[-1:])

    pieces = []
    for start in rng.sample(sorted(beside), len(beside)):
        if start not in order:
            walk(start)
            pieces.append(write(start))
    return ".".join(pieces)
