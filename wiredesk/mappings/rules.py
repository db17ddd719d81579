"""Mapping rules: the XML fields to extract and the Spark expression that transforms them.

Paths are child steps from the root element, matched by local name, and may include attribute
predicates such as ``link[@rel='enclosure']``. A missing element or attribute yields ``''``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit

from wiredesk.functions.xml_reader import Attribute, Each, Field, First, OwnText, Text


@dataclass(frozen=True)
class Rule:
    """Mapping for one output column, which ``build`` computes from the extracted ``fields``."""

    fields: tuple[Field, ...]
    build: Callable[[Mapping[Field, Column]], Column]

    @classmethod
    def of(cls, field: Field) -> Rule:
        """Create a rule that returns the field's value unchanged."""
        return cls((field,), lambda values: values[field])

    def then(self, func: Callable[[Column], Column]) -> Rule:
        """Create a rule that applies a column function to this rule's output."""
        return combine(func, self)


def combine(func: Callable[..., Column], *rules: Rule) -> Rule:
    """Create a rule that applies a column function to the outputs of several rules."""
    fields = tuple(field for rule in rules for field in rule.fields)
    return Rule(fields, lambda values: func(*(rule.build(values) for rule in rules)))


def constant(value: str) -> Rule:
    """Create a rule that returns the same string literal for every document."""
    return combine(lambda: lit(value))


def text(path: str) -> Rule:
    """Create a rule that extracts the text of the first match, including its descendants."""
    return Rule.of(First(path))


def own_text(path: str) -> Rule:
    """Create a rule that extracts the first direct text node of the first match."""
    return Rule.of(First(path, OwnText()))


def attribute(path: str, name: str) -> Rule:
    """Create a rule that extracts an attribute of the first match."""
    return Rule.of(First(path, Attribute(name)))


def each(path: str, field: Field | None = None) -> Rule:
    """Create a rule that collects the text, or ``field``, of every match into an array."""
    return Rule.of(Each(path, field or Text()))
