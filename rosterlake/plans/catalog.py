"""Find the ready-made queries by name, and read their parameters from text."""

from __future__ import annotations

import dataclasses
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Collection, Mapping
from decimal import Decimal
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from rosterlake import plans

Query = Callable[..., DataFrame]


class OptionError(ValueError):
    """A setting names no parameter of the query, or its value doesn't fit."""


def discover_queries() -> dict[str, Query]:
    """Every public function of `(spark, data_dir)` in the subpackages of `rosterlake.plans`."""
    found = {}
    for area in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if area.ispkg:
            members = vars(importlib.import_module(area.name))
            found.update(
                {name: member for name, member in members.items() if _is_query(member)}
            )
    return found


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )


def parse_query_options(query: Query, settings: Mapping[str, str]) -> dict[str, Any]:
    """Match settings to a query's parameters, or to the fields of its rules or policy."""
    unused = dict(settings)

    def take(owner: object, names: Collection[str]) -> dict[str, Any]:
        kinds = get_type_hints(owner)
        return {
            key: _parse_option(key, kinds[key], unused.pop(key))
            for key in unused.keys() & names
        }

    options = {}
    for name, parameter in list(inspect.signature(query).parameters.items())[2:]:
        default = parameter.default
        if dataclasses.is_dataclass(default):
            options[name] = dataclasses.replace(
                default, **take(type(default), vars(default))
            )
        else:
            options.update(take(query, [name]))
    if unused:
        raise OptionError(f"{query.__name__} has no parameter {', '.join(unused)}")
    return options


def _parse_option(name: str, kind: Any, text: str) -> Any:
    alternatives = get_args(kind) or (kind,)
    try:
        if get_origin(kind) is tuple:
            return tuple(int(part) for part in text.split(",") if part)
        if get_origin(kind) is Literal:
            return alternatives[alternatives.index(text)]
        if kind is bool:
            return {"true": True, "false": False}[text.lower()]
        return next(
            read for read in (Decimal, float, int, str) if read in alternatives
        )(text)
    except (ArithmeticError, KeyError, ValueError):
        raise OptionError(f"{name} can't be {text!r}") from None
