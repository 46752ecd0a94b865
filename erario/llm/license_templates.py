"""Text templates used to detect licenses."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """A license label, the text to search for, and the minimum word-level similarity required for a match."""

    label: str
    text: str
    min_similarity: float = 1.0


# Generic phrases that identify a license family.
BASE_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# Names of specific licenses, which must match word for word.
LICENSE_NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("bsd", "BSD 2-Clause"),
    Template("bsd", "BSD 3-Clause"),
    Template("cc0", "CC0 1.0"),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "MIT License"),
    Template("mpl", "Mozilla Public License"),
)

# Creative Commons conditions beyond attribution, mapped to the spelling variants of their full names.
_CONDITIONS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "nd": ("NoDerivatives", "No Derivatives", "NoDerivs", "No Derivative Works"),
    "sa": ("ShareAlike", "Share Alike"),
}
_COMBINATIONS = (("nc",), ("nd",), ("sa",), ("nc", "nd"), ("nc", "sa"))

CREATIVE_COMMONS_NAMES = (
    *(
        Template("-".join(("cc-by", *codes)), "-".join(("CC BY", *codes)))
        for codes in _COMBINATIONS
    ),
    *(
        Template(
            "-".join(("cc-by", *codes)),
            "-".join(("Creative Commons Attribution", *names)),
        )
        for codes in ((), *_COMBINATIONS)
        for names in product(*map(_CONDITIONS.get, codes))
    ),
)

# SPDX identifier prefix for each label. Creative Commons identifiers are already covered by the names above.
_SPDX_PREFIXES = {
    "agpl": "AGPL",
    "apache-2.0": "Apache-2.0",
    "bsd": "BSD",
    "gpl": "GPL",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl": "MPL",
    "unlicense": "Unlicense",
}

# GNU identifiers are unambiguous even without the SPDX tag.
_GNU_VERSIONS = ("AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0")

SPDX_TAGS = (
    *(
        Template(label, f"SPDX-License-Identifier: {prefix}")
        for label, prefix in _SPDX_PREFIXES.items()
    ),
    *(
        Template(version.partition("-")[0].lower(), version)
        for version in _GNU_VERSIONS
    ),
)

# Opening sentences of standard license notices. These use fuzzy matching because they are often slightly reworded.
NOTICES = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        0.8,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.8,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        0.8,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        0.8,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        0.8,
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        0.8,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.8,
    ),
)

TEMPLATES = (
    *BASE_PHRASES,
    *LICENSE_NAMES,
    *CREATIVE_COMMONS_NAMES,
    *SPDX_TAGS,
    *NOTICES,
)
