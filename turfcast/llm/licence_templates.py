"""Default licence notice templates for the licence scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """A licence notice's standard wording, with required key phrases in square brackets.

    Without brackets, the entire wording is required. Matching ignores ASCII case and punctuation.
    """

    label: str
    wording: str


# Short licence mentions, matched wherever their words appear consecutively.
MENTIONS = (
    LicenceTemplate("mit", "under the MIT license"),
    LicenceTemplate("apache-2", "Apache License, Version 2"),
    LicenceTemplate("cc-by-nc", "CC BY-NC"),
)

# The opening words of the standard notices of common public licences.
NOTICES = (
    LicenceTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a [copy of this software]",
    ),
    LicenceTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenceTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    LicenceTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenceTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted]",
    ),
    LicenceTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee]",
    ),
    LicenceTemplate("gpl-2", "under the [GNU General Public License], [version 2]"),
    LicenceTemplate("gpl-3", "under the [GNU General Public License], [version 3]"),
    LicenceTemplate(
        "gpl-2",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    LicenceTemplate(
        "gpl-3",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    LicenceTemplate(
        "lgpl", "under the terms of the [GNU Lesser General Public License]"
    ),
    LicenceTemplate(
        "agpl", "under the terms of the [GNU Affero General Public License]"
    ),
    LicenceTemplate(
        "mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenceTemplate(
        "epl", "made available under the terms of the [Eclipse Public License]"
    ),
    LicenceTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenceTemplate("cc0", "[CC0 1.0] Universal"),
    LicenceTemplate("cc-by", "CC BY 4.0"),
    LicenceTemplate(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    LicenceTemplate("cc-by-sa", "CC BY-SA"),
    LicenceTemplate(
        "cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike] License"
    ),
    LicenceTemplate("cc-by-nd", "CC BY-ND"),
    LicenceTemplate(
        "cc-by-nd",
        "licensed under a [Creative Commons Attribution-NoDerivatives] License",
    ),
    LicenceTemplate(
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution-NonCommercial] License",
    ),
    LicenceTemplate("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = MENTIONS + NOTICES
