"""Notice templates for detecting common licenses, labeled with SPDX identifiers."""

from dataclasses import dataclass

# License categories, ordered from least to most restrictive.
RESERVED = "reserved"
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    RESERVED,
)


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a license notice. Matching ignores case and punctuation."""

    license: str
    terms: str
    text: str


# Standard notice texts, as published by the license stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software"""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU = """you can redistribute it and/or modify it under the terms of the {title} as published by
the Free Software Foundation, either version {version} of the License"""

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
)

_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", "permissive", "under the MIT License"),
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate("Apache-2.0", "permissive", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE),
    LicenseTemplate("BSD-2-Clause", "permissive", "BSD 2-Clause"),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD),
    LicenseTemplate("BSD-3-Clause", "permissive", "BSD 3-Clause"),
    LicenseTemplate("BSD-3-Clause", "permissive", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("ISC", "permissive", "under the ISC License"),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate("MPL-2.0", "copyleft", "Mozilla Public License, Version 2.0"),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA),
    LicenseTemplate("Unlicense", "public_domain", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "public_domain", "CC0 1.0"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", RESERVED, "All rights reserved"),
    *(
        LicenseTemplate(
            spdx_id, "copyleft", pattern.format(title=title, version=version)
        )
        for spdx_id, title, version in _GNU_LICENSES
        for pattern in ("{title}, version {version}", _GNU)
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", category, f"{prefix} {version}")
        for code, title, category in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for prefix in (f"CC {code}", f"Creative Commons {title}")
    ),
)

# Every license also matches its SPDX tag, which may have a suffix such as "-or-later".
TEMPLATES = _TEXT_TEMPLATES + tuple(
    LicenseTemplate(spdx_id, category, f"SPDX-License-Identifier: {spdx_id}")
    for spdx_id, category in {
        template.license: template.terms for template in _TEXT_TEMPLATES
    }.items()
)
