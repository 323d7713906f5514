"""Pure-Python reference implementations used to verify the distributed rules and algorithms."""

import json
from collections import Counter
from collections.abc import Collection, Iterable

from ordermart import schemas

_ALLOWED_VALUES = {"category": schemas.CATEGORIES, "status": schemas.STATUSES}
_MIN_VALUES = {"quantity": 1, "unit_price": 0, "total_amount": 0}


def contract_errors(payload: str | None) -> list[str]:
    """Validate a payload against the order event contract and return the sorted violations."""
    try:
        fields = json.loads(
            payload, object_pairs_hook=_reject_duplicate_keys, parse_constant=int
        )
    except (TypeError, ValueError):
        return ["$: malformed"]
    if not isinstance(fields, dict):
        return ["$: type"]

    schema_fields = set(schemas.EVENT.names)
    errors = [
        f"$: required {name}"
        for name in schema_fields - fields.keys()
        if not name.endswith(("_name", "_city"))
    ]
    if fields.keys() - schema_fields:
        errors.append("$: additionalProperties")
    for name in schema_fields & fields.keys():
        value = fields[name]
        is_number = type(value) in (int, float)
        has_valid_type = (
            (is_number and (name != "quantity" or value % 1 == 0))
            if name in _MIN_VALUES
            else isinstance(value, str)
        )
        violations = {
            "type": not has_valid_type,
            "minLength": name.endswith("_id") and value == "",
            "minimum": name in _MIN_VALUES and is_number and value < _MIN_VALUES[name],
            "enum": name in _ALLOWED_VALUES and value not in _ALLOWED_VALUES[name],
        }
        errors += [f"$.{name}: {rule}" for rule in violations if violations[rule]]
    return sorted(errors)


def _reject_duplicate_keys(pairs: list[tuple]) -> dict:
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def components(nodes: Iterable, linked_sets: Iterable[Iterable]) -> dict:
    """Map each node to its connected component, treating all members of a linked set as connected."""
    component_by_node = {node: {node} for node in nodes}
    for members in linked_sets:
        merged = set().union(*(component_by_node[node] for node in members))
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def page_rank(nodes: Collection, edge_weights: Counter, iterations: int) -> dict:
    out_weights = Counter()
    for (source, _), weight in edge_weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in edge_weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores
