"""Telephone numbers as text."""

from __future__ import annotations


def written_as(number: str) -> set[str]:
    """The ways stations write a number: as it is, and without its leading 0."""
    return {number, number.removeprefix("0")} - {""}
