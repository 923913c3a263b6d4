"""Templates for common license notices, labeled by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# License names as they appear after "licensed under" or "released under".
_LICENSE_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0",
    "EPL-2.0": "the Eclipse Public License 2.0",
    "GFDL-1.3": "the GNU Free Documentation License, version 1.3",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License 2.0",
}

# Creative Commons license codes, titles and commonly used versions.
_CC_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")

# Clauses that grant or reserve rights, taken from each license's standard notice.
_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_GRANTS = {
    "AGPL-3.0": _GNU_GRANT.format("Affero General Public License", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "BSD-3-Clause": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution. "
        "3. Neither the name of"
    ),
    "GPL-2.0": _GNU_GRANT.format("General Public License", "2"),
    "GPL-3.0": _GNU_GRANT.format("General Public License", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LGPL-2.1": _GNU_GRANT.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU_GRANT.format("Lesser General Public License", "3"),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software"
    ),
}

TEMPLATES = (
    *(Template(spdx_id, f"under {title}") for spdx_id, title in _LICENSE_NAMES.items()),
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_NAMES
    ),
    *(
        Template(f"CC-{code}-{version}", text)
        for code, title in _CC_VARIANTS.items()
        for version in _CC_VERSIONS
        for text in (
            f"under CC {code} {version}",
            f"Creative Commons {title} {version}",
        )
    ),
    *(Template(spdx_id, grant) for spdx_id, grant in _GRANTS.items()),
)
