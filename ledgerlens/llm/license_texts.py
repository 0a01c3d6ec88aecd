"""Texts by which licences are declared: their names, notices, standard headers, SPDX lines and full texts."""

from __future__ import annotations

from importlib import resources

# Names under which licences are cited, under their SPDX identifiers.
NAMES = {
    "MIT": ["MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1",
                 "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3",
                 "GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3",
                 "GNU Affero General Public License Version 3, 19 November 2007", "GNU Affero General Public License"],
    "GFDL-1.3": ["GNU Free Documentation License, version 1.3"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0",
                        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0",
                        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}

_GNU = {
    "GPL-2.0": ("program", "GNU General Public License", "2"),
    "GPL-3.0": ("program", "GNU General Public License", "3"),
    "LGPL-2.1": ("library", "GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("library", "GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("program", "GNU Affero General Public License", "3"),
}
_GNU_GRANT = """This {0} is free software: you can redistribute it and/or modify it under the terms of the {1} as
published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."""
_GNU_WARRANTY = """This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {1} for more details.
You should have received a copy of the {1} along with this {0}. If not, see <https://www.gnu.org/licenses/>."""

HEADERS = {
    "Apache-2.0": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
                "This file is subject to the terms of the Mozilla Public License, version 2.0."],
} | {name: [_GNU_GRANT.format(*own), f"{_GNU_GRANT} {_GNU_WARRANTY}".format(*own)] for name, own in _GNU.items()}


def license_templates() -> dict[str, list[str]]:
    """All texts that declare each licence."""
    texts = {}
    for name, cited in NAMES.items():
        texts[name] = [*cited, *HEADERS.get(name, []), f"SPDX-License-Identifier: {name}"]
        texts[name] += [f"{way} under {'' if c.startswith('CC') else 'the '}{c}." for c in cited
                        for way in ("Licensed", "Released", "This work is licensed")]
        if name in _GNU:
            texts[name] += [f"SPDX-License-Identifier: {name}-{form}" for form in ("only", "or-later")]
        full = resources.files(__package__).joinpath("licenses", f"{name}.txt")
        if full.is_file():
            texts[name].append(full.read_text(encoding="utf-8"))
    return texts
