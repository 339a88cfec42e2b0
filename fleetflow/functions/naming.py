"""Column-name rules for foreign exports."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits


def snake_case(name: str) -> str:
    """Snake-case a column name.

    A capital starts a word if a small letter follows it, or if a small letter
    or a digit precedes it.  Words are lower-cased and joined by underscores,
    and so are the parts between other signs.  ``TripStartTimestamp`` ->
    ``trip_start_timestamp``, ``taxiID`` -> ``taxi_id``, ``Trip Total ($)`` ->
    ``trip_total``.
    """
    spaced = []
    for before, letter, after in zip(" " + name, name, name[1:] + " "):
        if letter in ascii_uppercase and (after in ascii_lowercase or before in ascii_lowercase + digits):
            spaced.append(" ")
        small = letter.lower()
        spaced.append(small if small in ascii_lowercase + digits else " ")
    return "_".join("".join(spaced).split())
