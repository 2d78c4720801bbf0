"""Standard notice templates for common licenses, with the key phrases required for a match."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice, matched ignoring case and punctuation.

    ``label`` is the lowercase SPDX identifier, if one exists.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]


def _build_name_templates(label: str, *names: str) -> list[LicenseTemplate]:
    """Build templates for short license references, which must match word for word."""
    return [
        LicenseTemplate(label, name, (name,))
        for name in (*names, f"SPDX-License-Identifier {label}")
    ]


def _build_gnu_templates(label: str, name: str, version: str) -> list[LicenseTemplate]:
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        f" of the {name} as published by the Free Software Foundation, either version {version} of"
        " the License, or (at your option) any later version."
    )
    return [
        LicenseTemplate(label, notice, (name, f"version {version} of the License")),
        *_build_name_templates(
            label, f"{name}, version {version}", f"{name} v{version}"
        ),
    ]


def _build_creative_commons_templates() -> list[LicenseTemplate]:
    terms = {
        "by": "Attribution",
        "nc": "NonCommercial",
        "sa": "ShareAlike",
        "nd": "NoDerivatives",
    }
    return [
        template
        for code in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
        for version in ("2.0", "3.0", "4.0")
        for template in _build_name_templates(
            f"cc-{code}-{version}",
            f"CC {code} {version}",
            f"Creative Commons {' '.join(terms[term] for term in code.split('-'))} {version}",
        )
    ]


_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)

TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted, free of charge", "without restriction"),
    ),
    *_build_name_templates(
        "mit", "under the MIT License", "under the terms of the MIT License"
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
        " except in compliance with the License. You may obtain a copy of the License at",
        ("Apache License", "except in compliance"),
    ),
    *_build_name_templates(
        "apache-2.0", "Apache License, Version 2.0", "Apache License 2.0"
    ),
    LicenseTemplate(
        "bsd-2-clause",
        f"{_BSD_CLAUSES} This software is provided by the copyright holders",
        (
            "are permitted provided that",
            "with the distribution. This software is provided",
        ),
    ),
    *_build_name_templates("bsd-2-clause", "BSD 2-Clause License"),
    LicenseTemplate(
        "bsd-3-clause",
        f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors"
        " may be used to endorse or promote products derived from this software",
        ("are permitted provided that", "endorse or promote"),
    ),
    *_build_name_templates("bsd-3-clause", "BSD 3-Clause License"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
        ("with or without fee is hereby granted",),
    ),
    *_build_name_templates("isc", "under the ISC License"),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
        ("Mozilla Public License, v. 2.0",),
    ),
    *_build_name_templates(
        "mpl-2.0", "Mozilla Public License Version 2.0", "Mozilla Public License 2.0"
    ),
    *_build_name_templates(
        "unlicense", "free and unencumbered software released into the public domain"
    ),
    *_build_name_templates("cc0-1.0", "CC0 1.0 Universal"),
    *_build_gnu_templates("gpl-2.0", "GNU General Public License", "2"),
    *_build_gnu_templates("gpl-3.0", "GNU General Public License", "3"),
    *_build_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("lgpl-3.0", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("agpl-3.0", "GNU Affero General Public License", "3"),
    *_build_creative_commons_templates(),
)

# Maps phrases to labels. Every occurrence is reported, regardless of context.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
