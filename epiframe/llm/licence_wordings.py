"""Notices and one-line references of common licences, as texts state them.

``{holder}`` stands for the name of whoever holds the rights.
"""

from __future__ import annotations

_BSD_SOURCE = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
_BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = [
    "Neither the name of {holder} nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission.",
    "The name of {holder} may not be used to endorse or promote products derived from this software without specific prior written permission.",
]
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
)


def _listed(*conditions: str) -> list[str]:
    """The grant with its conditions behind bullets, and behind numbers."""
    return [" ".join([_BSD_GRANT, *conditions]), " ".join([_BSD_GRANT, *[f"{n}. {c}" for n, c in enumerate(conditions, 1)]])]


def _gnu(name: str, version: str) -> list[str]:
    """The notice that programs carry if later versions may be used too."""
    return [
        f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, "
        f"either version {version} of the License, or (at your option) any later version."
    ]


#: Full notices by licence.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ],
    "ISC": [
        f"Permission to use, copy, modify, {joined} distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
        for joined in ("and", "and/or")
    ],
    "BSD-2-Clause": _listed(_BSD_SOURCE, _BSD_BINARY),
    "BSD-3-Clause": [notice for names in _BSD_NAMES for notice in _listed(_BSD_SOURCE, _BSD_BINARY, names)],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004",
    ],
    "GPL-2.0-or-later": _gnu("GNU General Public License", "2"),
    "GPL-3.0-or-later": _gnu("GNU General Public License", "3"),
    "LGPL-2.0-or-later": _gnu("GNU Library General Public License", "2") + _gnu("GNU Lesser General Public License", "2"),
    "LGPL-2.1-or-later": _gnu("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0-or-later": _gnu("GNU Lesser General Public License", "3"),
    "AGPL-3.0-or-later": _gnu("GNU Affero General Public License", "3"),
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0 1. Definitions",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
#: How texts name a licence after words such as "licensed under".
NAMES = {
    "MIT": ["the MIT License", "MIT"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache-2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL version 2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL version 3", "GPLv3", "GPL-3.0"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0"],
    "BSD-2-Clause": ["the 2-Clause BSD License", "the BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the 3-Clause BSD License", "the BSD 3-Clause License", "BSD-3-Clause"],
    "MPL-2.0": ["the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0", "MPL-2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
}
VERBS = ["licensed under", "released under", "distributed under", "available under"]
#: Licences whose tags may add that later versions are allowed, or that they are not.
VERSIONED = ["GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"]


def short_forms() -> dict[str, list[str]]:
    """One-line references by licence: each name after each verb, and machine-readable tags."""
    forms = {licence: [f"{verb} {name}" for verb in VERBS for name in names] for licence, names in NAMES.items()}
    for licence in {*NOTICES, *NAMES}:
        forms.setdefault(licence, []).append(f"SPDX-License-Identifier: {licence}")
    for licence in VERSIONED:
        forms.setdefault(licence, []).append(f"SPDX-License-Identifier: {licence}-only")
        later = forms.setdefault(f"{licence}-or-later", [])
        later += [f"{verb} {name} or {end}" for verb in VERBS for name in NAMES.get(licence, []) for end in ("later", "any later version")]
    return forms
