"""Default notice templates for licence scanning."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """The standard wording of a licence notice and the key phrases required for a match."""

    label: str
    wording: str
    key_phrases: tuple[str, ...]


# Phrases that are reported on every exact match.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Creative Commons licence names, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
# GNU licences as (label, name, version) tuples.
_GNU = (
    ("agpl-3.0", "GNU Affero General Public License", "3"),
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
)

# Short licence statements and the opening words of standard licence headers.
NOTICES = (
    Notice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("redistribution and use", "binary forms"),
    ),
    Notice(
        "cc-by",
        "licensed under a Creative Commons Attribution",
        ("Creative Commons Attribution",),
    ),
    Notice("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("permission to use", "with or without fee"),
    ),
    Notice("mit", "under the MIT License", ("MIT License",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("hereby granted", "free of charge"),
    ),
    Notice(
        "mpl-2.0",
        "the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    *(
        Notice(f"cc-{abbreviation.lower()}", phrase, (phrase,))
        for abbreviation, name in _CREATIVE_COMMONS.items()
        for phrase in (f"CC {abbreviation}", f"Creative Commons {name}")
    ),
    *(
        Notice(
            label,
            f"under the {name}{separator} version {version}",
            (name, f"version {version}"),
        )
        for label, name, version in _GNU
        for separator in (",", " as published by the Free Software Foundation, either")
    ),
)
