"""Filter JSON documents while preserving the original text of retained values.

Spark's JSON writers normalise numbers, so ``20.0`` would be written as ``20``. These helpers copy
retained values verbatim from the source text instead.
"""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n,:]*")


def _iter_raw_items(container: str) -> Iterator[str]:
    """Yield the raw text of a valid JSON array's elements, or a valid object's keys and values."""
    decoder = json.JSONDecoder(parse_float=str, parse_int=str)
    end = 1
    while (
        container[start := _SEPARATOR_PATTERN.match(container, end).end()] not in "]}"
    ):
        _, end = decoder.raw_decode(container, start)
        yield container[start:end]


def _parse_raw_members(raw_json: str) -> dict[str, tuple[str, str]]:
    """Map each object key to its raw (key, value) text, keeping the last of any duplicate keys."""
    items = _iter_raw_items(raw_json) if raw_json.startswith("{") else iter(())
    return {json.loads(key): (key, value) for key, value in zip(items, items)}


def _select_stations(document: str, positions: list[int]) -> str:
    top_level = _parse_raw_members(document.lstrip())
    _, data = top_level.get("data", ("", ""))
    _, stations = _parse_raw_members(data).get("stations", ("", ""))
    records = list(_iter_raw_items(stations)) if positions else []
    selected_json = ",".join(records[position - 1] for position in positions)
    top_level["data"] = '"data"', f'{{"stations":[{selected_json}]}}'
    return "{" + ",".join(f"{key}:{value}" for key, value in top_level.values()) + "}"


def with_stations_at(document: Column | str, positions: Column | str) -> Column:
    """Reduce a valid feed document's ``data`` to the stations at the given 1-based positions."""

    @F.arrow_udf("string")
    def select_stations_udf(documents: pa.Array, position_lists: pa.Array) -> pa.Array:
        texts = (
            _select_stations(text.as_py(), indices.as_py())
            for text, indices in zip(documents, position_lists)
        )
        return pa.array(texts, pa.string())

    return select_stations_udf(document, positions)
