"""Text templates for detecting common licenses: their standard notices and distinctive clauses."""

# A bare "All rights reserved" notice. Many open licenses also start with one, so it applies only if none matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _license_notices(*names: str) -> list[str]:
    return [
        f"{verb} under the {name}"
        for name in names
        for verb in ("Licensed", "Released", "This work is licensed")
    ]


def _gnu_templates(name: str, abbreviation: str, version: str) -> list[str]:
    grant = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version."
    )
    return [
        *_license_notices(
            f"{name}, version {version}", f"GNU {abbreviation} v{version}"
        ),
        f"{name} Version {version}",
        grant,
    ]


def _title_templates(*titles: str) -> list[str]:
    return [*_license_notices(*titles), *titles]


def _creative_commons_templates(terms: str, abbreviation: str) -> list[str]:
    return _license_notices(
        f"Creative Commons {terms} 4.0 International License", f"CC {abbreviation} 4.0"
    )


_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

_ANY_PURPOSE_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted"
)

# Templates for each license, keyed by SPDX identifier.
TEMPLATES = {
    "0BSD": [*_title_templates("Zero-Clause BSD License"), f"{_ANY_PURPOSE_GRANT}."],
    "AGPL-3.0": _gnu_templates("GNU Affero General Public License", "AGPL", "3"),
    "Apache-2.0": [
        *_license_notices("Apache License, Version 2.0"),
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "Artistic-1.0": _title_templates("Artistic License"),
    "Artistic-2.0": _title_templates("Artistic License 2.0"),
    "BSD-2-Clause": [*_license_notices("BSD 2-Clause License"), _BSD_TEXT],
    "BSD-3-Clause": [
        *_license_notices("BSD 3-Clause License"),
        f"{_BSD_TEXT} Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission.",
    ],
    "BSL-1.0": _title_templates("Boost Software License, Version 1.0"),
    "CC-BY-4.0": _creative_commons_templates("Attribution", "BY"),
    "CC-BY-NC-4.0": _creative_commons_templates("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-SA-4.0": _creative_commons_templates("Attribution-ShareAlike", "BY-SA"),
    "CC0-1.0": _title_templates(
        "CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"
    ),
    "EPL-1.0": _title_templates("Eclipse Public License v 1.0"),
    "EPL-2.0": _title_templates("Eclipse Public License v 2.0"),
    "GFDL-1.2": _title_templates("GNU Free Documentation License Version 1.2"),
    "GFDL-1.3": _title_templates("GNU Free Documentation License Version 1.3"),
    "GPL-1.0": _gnu_templates("GNU General Public License", "GPL", "1"),
    "GPL-2.0": _gnu_templates("GNU General Public License", "GPL", "2"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "GPL", "3"),
    "ISC": [
        *_license_notices("ISC License"),
        f"{_ANY_PURPOSE_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.0": _gnu_templates("GNU Library General Public License", "LGPL", "2"),
    "LGPL-2.1": _gnu_templates("GNU Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu_templates("GNU Lesser General Public License", "LGPL", "3"),
    "MIT": [
        *_license_notices("MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ],
    "MPL-1.1": [
        *_title_templates("Mozilla Public License, Version 1.1"),
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may '
        "not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "MPL-2.0": [
        *_title_templates("Mozilla Public License, Version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ],
    "PSF-2.0": _title_templates("Python Software Foundation License Version 2"),
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "Zlib": [
        *_title_templates("zlib License"),
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions:",
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}
