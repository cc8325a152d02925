"""Link-list cleaning, as column expressions over ``links array<string>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_links(text: Column) -> Column:
    """Split link text at runs of spaces and tabs, dropping empty strings.
    Order, repeats, self-links and '|' inside a target are kept."""
    # Tabs become spaces so that the split is on one plain character, which
    # avoids a regular expression over long link lists.
    return F.array_remove(F.split(F.translate(text, "\t", " "), " ", -1), "")


def first_occurrences(links: Column) -> Column:
    """Keep each target's first occurrence, in order."""
    return F.array_distinct(links)


def without_self_links(links: Column, title: Column) -> Column:
    """Drop targets equal to the page's own title (exact comparison)."""
    return F.array_remove(links, title)


def split_on_pipes(links: Column) -> Column:
    """Split every target further at '|', dropping empty parts; the order of
    targets and parts is kept, repeats stay."""
    return F.array_remove(F.flatten(F.transform(links, lambda x: F.split(x, r"\|"))), "")


def clean_for_as_of(links: Column, title: Column) -> Column:
    """Point-in-time ranking cleaning: self-links removed, each target once."""
    return first_occurrences(without_self_links(links, title))
