"""Notice templates used to detect common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """The standard wording of a license notice, and the key phrases required for a match."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Opening lines and distinctive sentences from the license texts and their standard headers.
_NOTICES = (
    Template("mit", "Released under the MIT License", ("MIT License",)),
    Template("mit", "Licensed under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        ("hereby granted", "free of charge"),
    ),
    Template("apache-2.0", "Apache License, Version 2.0", ("Apache License", "2.0")),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "permitted provided"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("without fee", "hereby granted"),
    ),
    Template(
        "mpl-2.0", "Mozilla Public License, v. 2.0", ("Mozilla Public License", "2.0")
    ),
    Template("gpl", "GNU General Public License", ("General Public License",)),
    Template(
        "lgpl", "GNU Lesser General Public License", ("Lesser General Public License",)
    ),
    Template(
        "agpl", "GNU Affero General Public License", ("Affero General Public License",)
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0", "CC0 1.0 Universal", ("CC0",)),
    Template("cc-by", "Licensed under CC BY", ("CC BY",)),
    Template(
        "cc-by", "Creative Commons Attribution", ("Creative Commons Attribution",)
    ),
    Template("reserved", "All rights reserved", ("rights reserved",)),
)

_GPL_VERSIONS = tuple(
    Template(
        f"gpl-{version}.0", text, ("GNU General Public License", f"version {version}")
    )
    for version in (2, 3)
    for text in (
        f"GNU General Public License, version {version}",
        "GNU General Public License as published by the Free Software Foundation, either"
        f" version {version} of the License",
    )
)

_CC_CONDITION_CODES = {
    "NonCommercial": "nc",
    "NoDerivatives": "nd",
    "NoDerivs": "nd",
    "ShareAlike": "sa",
}
_CC_TEMPLATES = (
    *(
        Template(f"cc-by-{code}", f"CC BY-{code}", ("CC BY", code))
        for code in ("nc", "nd", "sa")
    ),
    *(
        Template(f"cc-by-{code}", f"Attribution-{name}", ("Attribution", name))
        for name, code in _CC_CONDITION_CODES.items()
    ),
)

# Short license names used in README files and package listings.
_SHORT_NAMES = {
    "agpl": ("AGPLv3",),
    "apache-2.0": ("Apache 2.0 License", "License: Apache 2.0"),
    "bsd": ("BSD License", "License: BSD", "BSD 2-Clause", "BSD 3-Clause"),
    "gpl-2.0": ("GPLv2", "GPL v2"),
    "gpl-3.0": ("GPLv3", "GPL v3"),
    "isc": ("ISC License", "License: ISC"),
    "lgpl": ("LGPLv2", "LGPLv3"),
    "mit": ("MIT License", "License: MIT"),
}
_MENTIONS = tuple(
    Template(label, name, (name,))
    for label, names in _SHORT_NAMES.items()
    for name in names
)

_SPDX_TAGS = tuple(
    Template(name, f"SPDX-License-Identifier: {name}", (f"Identifier: {name}",))
    for name in (
        "agpl",
        "apache-2.0",
        "bsd",
        "gpl-2.0",
        "gpl-3.0",
        "isc",
        "lgpl",
        "mit",
        "mpl-2.0",
    )
)

TEMPLATES = _NOTICES + _GPL_VERSIONS + _CC_TEMPLATES + _MENTIONS + _SPDX_TAGS

# Phrases that assign their label wherever they occur, without requiring a template match.
BASE_PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)
