"""Registry of fact and component tables and how each is derived from its upstream tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from latelane.operators import components, facts
from latelane.operators.components import COMPONENT_KEY, REVIEW_COMPONENT_KEY
from latelane.session import staged
from latelane.sources.schemas import Tables


@dataclass(frozen=True)
class Fact:
    key: tuple[str, ...]
    build: Callable[[Tables], DataFrame]


@dataclass(frozen=True)
class Component:
    key: tuple[str, ...]
    fact: str
    build: Callable[[DataFrame], DataFrame]


FACTS = {
    "order_fact": Fact(("order_id",), facts.order_fact),
    "seller_fact": Fact(
        ("order_id",), lambda model: facts.seller_fact(model["order_fact"], model)
    ),
    "category_fact": Fact(
        ("order_id", "category"),
        lambda model: facts.category_fact(model["order_fact"], model),
    ),
}
COMPONENTS = {
    "monthly_components": Component(
        COMPONENT_KEY, "order_fact", components.monthly_components
    ),
    "seller_components": Component(
        COMPONENT_KEY, "seller_fact", components.seller_components
    ),
    "category_components": Component(
        COMPONENT_KEY, "category_fact", components.category_components
    ),
    "review_components": Component(
        REVIEW_COMPONENT_KEY, "order_fact", components.review_components
    ),
    "daily_components": Component(("day",), "order_fact", components.daily_components),
}


class Model:
    """Looks up sources, facts and components by name in `overrides`, then `tables`, deriving missing ones on demand."""

    def __init__(self, tables: Tables, **overrides: DataFrame):
        self._tables = tables
        self._frames = overrides

    def __contains__(self, name: str) -> bool:
        return (
            name in self._frames
            or name in self._tables
            or name in FACTS
            or name in COMPONENTS
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = (
                self._tables[name] if name in self._tables else derive(self, name)
            )
        return self._frames[name]


def derive(tables: Tables, name: str) -> DataFrame:
    """Compute a fact or component from its upstream tables."""
    if name in FACTS:
        return FACTS[name].build(tables)
    return COMPONENTS[name].build(tables[COMPONENTS[name].fact])


def build_reporting_model(sources: Tables) -> Model:
    """Build a model shared by multiple reports, materializing the order fact once without its unused columns."""
    fact = staged(facts.order_fact(sources).drop(*facts.DETAIL_COLUMNS))
    by_seller = components.seller_components(
        fact.filter(facts.SINGLE_SELLER), sources["sellers"]
    )
    return Model(sources, order_fact=fact, seller_components=by_seller)
