"""Fitted tree ensembles as plain values, read from their printed form."""

from __future__ import annotations

import re


def read_trees(printed: str) -> list[tuple[float, object]]:
    """(weight, root) of each tree; a node is a prediction or (feature, limit,
    node if at most the limit, node if above)."""
    weights = [float(w) for w in re.findall(r"Tree \d+ \(weight ([-0-9.E]+)\)", printed)]
    lines = iter([x.strip() for x in printed.splitlines() if re.match(r"\s*(If|Else|Predict)", x)])

    def node():
        line = next(lines)
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, limit = re.search(r"feature (\d+) <= ([-0-9.E]+)", line).groups()
        low = node()
        next(lines)
        return int(feature), float(limit), low, node()

    return [(weight, node()) for weight in weights]
