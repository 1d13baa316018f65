"""Default license templates: names, standard excerpts and headers of common public licenses."""

from __future__ import annotations

# License names as they appear in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3",
    ],
    "LGPL-2.1": ["Lesser General Public License, version 2"],
    "LGPL-3.0": ["Lesser General Public License, version 3"],
    "AGPL-3.0": ["Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Commons Attribution-ShareAlike 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Attribution-NonCommercial-NoDerivatives 4.0",
    ],
}

# Excerpts of the license texts, used to detect copies that omit the license name.
_LICENSE_EXCERPTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "Apache-2.0": """Unless required by applicable law or agreed to in writing, software distributed
        under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
        ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    "BSD-3-Clause": """Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific
        prior written permission.""",
    "GPL-1.0-or-later": """This program is free software: you can redistribute it and/or modify it
        under the terms of the GNU General Public License as published by the Free Software
        Foundation""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: 1. Redistributions
    of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
    ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
    MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
    COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
    ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
    OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

# Each license's standard header, or its terms if it does not define a header.
_LICENSE_HEADERS = {
    "BSD-2-Clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS} 3. {_LICENSE_EXCERPTS['BSD-3-Clause']} {_BSD_DISCLAIMER}",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
        2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
    "GPL-1.0-or-later": """This program is free software; you can redistribute it and/or modify it
        under the terms of the GNU General Public License as published by the Free Software
        Foundation; either version 1, or (at your option) any later version.""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation; either
        version 2 of the License, or (at your option) any later version.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    "LGPL-2.1": """This library is free software; you can redistribute it and/or modify it under the
        terms of the GNU Lesser General Public License as published by the Free Software Foundation;
        either version 2.1 of the License, or (at your option) any later version.""",
    "LGPL-3.0": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU Lesser General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version.""",
    "AGPL-3.0": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU Affero General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version.""",
    "CC0-1.0": """To the greatest extent permitted by, but not in contravention of, applicable law,
        Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives,
        abandons, and surrenders all of Affirmer's Copyright and Related Rights and associated
        claims and causes of action""",
}

_CC_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_LICENSE_HEADERS |= {
    f"CC-{code.upper()}-4.0": f"""This work is licensed under the Creative Commons
        {"-".join(_CC_TERMS[term] for term in code.split("-"))} 4.0 International License. To view a
        copy of this license, visit http://creativecommons.org/licenses/{code}/4.0/"""
    for code in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
}

TEMPLATES = (
    *(
        (license_id, name)
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        (license_id, f"License-Identifier: {license_id}")
        for license_id in _LICENSE_NAMES
    ),
    *_LICENSE_EXCERPTS.items(),
    *_LICENSE_HEADERS.items(),
)
