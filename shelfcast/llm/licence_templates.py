"""Notice templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice. A match may differ from ``text`` in some words, but must contain every key phrase verbatim.

    If ``key_phrases`` is empty, the whole text is used as the key phrase, so only exact occurrences match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


def _build_gnu_templates(label: str, name: str) -> list[Template]:
    key_phrases = (f"GNU {name} License",)
    header = (
        f"you can redistribute it and/or modify it under the terms of the GNU {name} License "
        "as published by the Free Software Foundation"
    )
    return [
        Template(label, header, key_phrases),
        Template(label, f"licensed under the GNU {name} License", key_phrases),
    ]


def _build_creative_commons_templates(code: str, name: str) -> list[Template]:
    notice = f"This work is licensed under a Creative Commons {name} 4.0 International License"
    return [
        Template(code.lower(), code),
        Template(code.lower(), notice, (f"Creative Commons {name}",)),
    ]


# Phrases that indicate a licence statement regardless of context.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# The standard notices and opening clauses of widely used licences.
NOTICES = (
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template("mit", "Released under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        ("with or without fee",),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    *_build_gnu_templates("gpl", "General Public"),
    *_build_gnu_templates("lgpl", "Lesser General Public"),
    *_build_gnu_templates("agpl", "Affero General Public"),
    *(
        Template(
            f"gpl-{version}.0",
            f"GNU General Public License{separator} version {version}",
            key_phrases,
        )
        for version in (2, 3)
        for key_phrases in [("GNU General Public License", f"version {version}")]
        for separator in (",", " as published by the Free Software Foundation, either")
    ),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "Creative Commons Attribution"),
    *_build_creative_commons_templates("CC-BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_templates("CC-BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("CC-BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_templates(
        "CC-BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates(
        "CC-BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    *(
        Template(spdx_id.lower(), f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in (
            "Apache-2.0",
            "MIT",
            "BSD",
            "ISC",
            "MPL-2.0",
            "Unlicense",
            "GPL-2.0",
            "GPL-3.0",
            "LGPL",
            "AGPL",
        )
    ),
)
