"""Brute-force Python reference implementation of the export rules. Shares no code with the library."""

import json
import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations, product
from string import hexdigits


class MixedListError(Exception):
    pass


def parse(text):
    """Return the parsed JSON object, or a rejection reason if the text is not one."""
    if not text:
        return "missing"
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return "invalid_json"
    return value if isinstance(value, dict) else "not_object"


def path_to_column_name(path):
    return "_".join(map(str, path))


def paths(value, path=()):
    """Return ``(path, text)`` for every leaf. In a path, keys are strings and list indexes are integers."""
    if isinstance(value, dict):
        return [leaf for key in value for leaf in paths(value[key], (*path, key))]
    if path and isinstance(path[-1], int):
        raise MixedListError(path_to_column_name(path[:-1]))
    if not isinstance(value, list):
        return [(path, str(value))]
    if value[:1] and isinstance(value[0], dict):
        return paths(dict(enumerate(value)), path)
    return [(path, json.dumps(value))]


def flat(document):
    return {path_to_column_name(path): text for path, text in paths(document)}


def get_rejection_reason(text):
    """Return ``(reason, list name)`` if the text can't be flattened, else ``None``."""
    document = parse(text)
    if isinstance(document, str):
        return document, None
    try:
        paths(document)
    except MixedListError as error:
        return "mixed_list", error.args[0]
    return None


def split_name(name):
    """Split a numbered column name into ``(group, index, suffix)``. Return ``None`` for other names."""
    parts = name.split("_")
    for position in range(len(parts) - 2, 0, -1):
        group = "_".join(parts[:position])
        digits = parts[position]
        suffix = "_".join(parts[position + 1 :])
        if group and suffix and digits.isascii() and digits.isdigit():
            return group, int(digits), suffix
    return None


def is_blank(text):
    return all(
        character.isspace() and not "\x1c" <= character <= "\x1f" for character in text
    )


def denormalize(cells_by_seq, groups=None):
    """Return ``(doc_seq, group, index, row)`` tuples for a collection, given each document's cells in natural order."""
    order = {
        name: pos
        for pos, name in enumerate(
            {name: 0 for cells in cells_by_seq.values() for name in cells}
        )
    }
    if groups is None:
        groups = defaultdict(set)
        for group, _, suffix in filter(None, map(split_name, order)):
            groups[group].add(suffix)
    rows = []
    for seq, cells in cells_by_seq.items():
        parent = {name: text for name, text in cells.items() if not split_name(name)}
        items = defaultdict(dict)
        for name in sorted(cells.keys() - parent.keys(), key=order.get):
            if not is_blank(cells[name]):
                group, index, suffix = split_name(name)
                items[group, index][suffix] = cells[name]
        for group in groups.keys() - {group for group, _ in items}:
            items[group, -1] = dict.fromkeys(groups[group], "")
        rows += [
            (seq, *item_key, parent | item)
            for item_key, item in (items or {("", -1): {}}).items()
        ]
    return rows


def route(documents):
    def is_nested(value):
        return (
            value != {}
            if isinstance(value, dict)
            else isinstance(value, list) and dict in map(type, value)
        )

    sample = documents[:100]
    return (
        "nested"
        if 10 * sum(any(map(is_nested, doc.values())) for doc in sample) > len(sample)
        else "simple"
    )


def export(documents, route_override=None):
    """Return a collection's exported rows as dicts, or ``None`` if its export fails."""
    if (route_override or route(documents)) == "simple":
        rows = [
            {key: str(value) for key, value in document.items()}
            for document in documents
        ]
    else:
        try:
            rows = [
                row for *_, row in denormalize(dict(enumerate(map(flat, documents))))
            ]
        except MixedListError:
            return None
    return rows if any(rows) else []


def figures(rows):
    """Return a table's row, column and populated cell counts."""
    rows = rows or []
    return len(rows), len(set().union(*rows)), sum(map(len, rows))


def project(rows, columns):
    return [tuple(map(row.get, columns)) for row in rows or []]


def as_document(value):
    """Convert a typed value to its JSON form, dropping null fields and stringifying dates, timestamps and decimals."""
    if isinstance(value, dict):
        return {
            key: as_document(member)
            for key, member in value.items()
            if member is not None
        }
    if isinstance(value, list):
        return list(map(as_document, value))
    return (
        value.isoformat()
        if isinstance(value, date)
        else str(value) if isinstance(value, Decimal) else value
    )


class Dump:
    """Dump rows ``(doc_seq, collection, text)``, parsed and grouped by collection in natural order."""

    def __init__(self, rows):
        self.rows = sorted(rows)
        self.documents = defaultdict(list)
        self.accepted = defaultdict(dict)
        for seq, name, text in self.rows:
            if isinstance(document := parse(text), dict):
                self.documents[name].append(document)
                if not get_rejection_reason(text):
                    self.accepted[name][seq] = document
        self.cells = {
            name: {seq: flat(doc) for seq, doc in docs.items()}
            for name, docs in self.accepted.items()
        }
        self.denormalized = {
            name: denormalize(cells) for name, cells in self.cells.items()
        }

    def each_accepted(self):
        return [
            (seq, name, doc)
            for name, docs in self.accepted.items()
            for seq, doc in docs.items()
        ]

    def stringify_top_level_fields(self):
        parsed = [(seq, name, parse(text)) for seq, name, text in self.rows]
        return [
            (seq, name, key, str(doc[key]))
            for seq, name, doc in parsed
            if isinstance(doc, dict)
            for key in doc
        ]

    def flatten_documents(self):
        return [
            (seq, name, *cell)
            for seq, name, doc in self.each_accepted()
            for cell in flat(doc).items()
        ]

    def rejected_documents(self):
        return [
            (seq, name, *get_rejection_reason(text))
            for seq, name, text in self.rows
            if get_rejection_reason(text)
        ]

    def flatten_name_collisions(self):
        cell_values = defaultdict(list)
        for seq, name, doc in self.each_accepted():
            for path, text in paths(doc):
                cell_values[seq, name, path_to_column_name(path)].append(text)
        return [
            (*key, len(values), values[0], values[-1])
            for key, values in cell_values.items()
            if len(values) > 1
        ]

    def child_rows_lossless(self):
        cells = {}
        for seq, name, doc in self.each_accepted():
            for path, text in paths(doc):
                prefix_len = max(
                    (
                        pos + 1
                        for pos, segment in enumerate(path)
                        if isinstance(segment, int)
                    ),
                    default=0,
                )
                table = path_to_column_name(
                    segment for segment in path[:prefix_len] if isinstance(segment, str)
                )
                index_path = ".".join(
                    str(segment) for segment in path if isinstance(segment, int)
                )
                cells[
                    seq, name, table, index_path, path_to_column_name(path[prefix_len:])
                ] = text
        return [(*key, text) for key, text in cells.items()]

    def flattened_column_layout(self):
        rows = []
        for name, docs in self.cells.items():
            seqs_by_column = defaultdict(list)
            for seq, cells in docs.items():
                for column in cells:
                    seqs_by_column[column].append(seq)
            rows += [
                (name, col, pos, seqs[0], len(seqs))
                for pos, (col, seqs) in enumerate(seqs_by_column.items(), 1)
            ]
        return rows

    def numbered_group_catalog(self):
        cells_by_group = defaultdict(list)
        for seq, name, column, _ in self.flatten_documents():
            if parts := split_name(column):
                cells_by_group[name, parts[0]].append((parts[1], column, parts[2], seq))
        distinct_by_group = {
            key: list(map(set, zip(*cells))) for key, cells in cells_by_group.items()
        }
        return [
            (*key, max(indexes), len(names), ", ".join(sorted(suffixes)), len(seqs))
            for key, (indexes, names, suffixes, seqs) in distinct_by_group.items()
        ]

    def denormalize_documents(self):
        return [
            (seq, name, group, index, *cell)
            for name, rows in self.denormalized.items()
            for seq, group, index, row in rows
            for cell in row.items()
        ]

    def denormalize_fanout(self):
        result = []
        for name, rows in self.denormalized.items():
            rows_per_doc = Counter(seq for seq, *_ in rows)
            groups = {group for _, group, _, _ in rows} - {""}
            placeholder_count = sum(
                group != "" and index == -1 for _, group, index, _ in rows
            )
            counts = (
                len(rows_per_doc),
                len(groups),
                len(rows),
                placeholder_count,
                max(rows_per_doc.values()),
            )
            result.append((name, *counts, len(rows) / len(rows_per_doc)))
        return result

    def overwritten_parent_values(self):
        overwrites = defaultdict(list)
        for seq, name, group, index, column, text in self.denormalize_documents():
            if self.cells[name][seq].get(column, text) != text:
                overwrites[name, group, column].append((seq, index))
        return [
            (
                *key,
                sum(index >= 0 for _, index in rows),
                sum(index < 0 for _, index in rows),
                len(dict(rows)),
            )
            for key, rows in overwrites.items()
        ]


def relationships(tables):
    """Infer relationships between tables (lists of dicts) by comparing the value sets of all column pairs."""
    cells = {name: defaultdict(list) for name in tables}
    for name, rows in tables.items():
        for row in rows:
            for column, text in row.items():
                cells[name][column].append(text)
    edges = []
    for left_table, right_table in combinations(tables, 2):
        for left_col, left_values in cells[left_table].items():
            object_id_count = sum(
                len(text) == 24 and set(text) <= set(hexdigits) for text in left_values
            )
            is_candidate = left_col.endswith(
                ("_id", "Id", "Ref", "Reference")
            ) or 2 * object_id_count > len(left_values)
            for right_col, right_values in cells[right_table].items():
                if (
                    right_col == "_id"
                    and is_candidate
                    and (set(left_values) - {""}) & set(right_values)
                ):
                    edges.append(
                        (
                            left_table,
                            left_col,
                            right_table,
                            right_col,
                            "foreign_key",
                            "high",
                        )
                    )
                if (
                    "_id" not in (left_col, right_col)
                    and left_col.lower() == right_col.lower()
                    and set(left_values) & set(right_values)
                ):
                    edges.append(
                        (
                            left_table,
                            left_col,
                            right_table,
                            right_col,
                            "common_field",
                            "medium",
                        )
                    )
    return edges


def find_join_paths(edges):
    """Find the shortest join paths between tables over undirected edges, using the Floyd-Warshall algorithm."""
    nodes = sorted({node for edge in edges for node in edge})
    hops = defaultdict(
        lambda: math.inf, {(a, b): 1 for edge in edges for a, b in (edge, edge[::-1])}
    )
    hops.update({(node, node): 0 for node in nodes})
    for via, a, b in product(nodes, repeat=3):
        hops[a, b] = min(hops[a, b], hops[a, via] + hops[via, b])
    return [
        (
            *(a, b, hops[a, b]),
            min(
                next_hop
                for next_hop in nodes
                if hops[a, next_hop] == 1 and hops[next_hop, b] == hops[a, b] - 1
            ),
            min(node for node in nodes if hops[a, node] < math.inf),
        )
        for a, b in product(nodes, repeat=2)
        if 0 < hops[a, b] < math.inf
    ]
