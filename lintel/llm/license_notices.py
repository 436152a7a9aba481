"""Training data for licence detection: standard notices by family, and similar-looking negative examples."""

UNKNOWN = "unknown"
PROPRIETARY_FAMILY = "Proprietary"

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the"
)
_GNU_SOURCE = "as published by the Free Software Foundation"
_GNU_COPY = "You should have received a copy of the"

# Creative Commons licence element codes and their full names.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}


def _creative_commons_names(*codes: str) -> tuple[str, ...]:
    full_names = ("-".join(map(_CC_ELEMENTS.get, code.split("-"))) for code in codes)
    return *(f"CC {code}" for code in codes), *(
        f"Creative Commons {full_name}" for full_name in full_names
    )


def _gnu_notices(name: str) -> tuple[str, ...]:
    return (
        f"This program {_GNU_GRANT} {name} {_GNU_SOURCE}",
        f"{_GNU_COPY} {name} along with this program.",
    )


# Identifiers and names for each licence family.
LICENSE_NAMES = {
    "Apache": ("Apache-2.0", "Apache License", "Apache Software License"),
    "MIT": ("MIT License", "Expat License"),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause", "BSD License", "BSD-style license"),
    "ISC": ("ISC License",),
    "GPL": (
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
        "GNU GPL",
        "GNU General Public License",
    ),
    "LGPL": (
        "LGPL",
        "LGPLv2",
        "LGPLv3",
        "GNU Lesser General Public License",
        "GNU Library General Public License",
    ),
    "AGPL": ("AGPL", "AGPLv3", "GNU Affero General Public License"),
    "MPL": ("MPL-2.0", "Mozilla Public License"),
    "EPL": ("EPL-2.0", "Eclipse Public License"),
    "CC-BY": _creative_commons_names("BY"),
    "CC-BY-SA": _creative_commons_names("BY-SA"),
    "CC-BY-ND": _creative_commons_names("BY-ND"),
    "CC-BY-NC": _creative_commons_names("BY-NC", "BY-NC-SA", "BY-NC-ND"),
    "Public-Domain": ("CC0", "Unlicense", "Creative Commons Public Domain Dedication"),
    UNKNOWN: (
        "license",
        "Vendor License",
        "Research Use License",
        "End User License Agreement",
    ),
}

# Licence name suffixes. Every family is trained with all of them so that the version does not predict the family.
VERSION_SUFFIXES = (
    "",
    " 4.0 International License",
    ", Version 2.0",
    " License",
    " 3.0",
    " 2.1 or later",
    " 1.0",
)

# Notice templates with a placeholder for the licence name.
SENTENCE_TEMPLATES = (
    "Licensed under the {}.",
    "Released under {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.",
    "The content is available under {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Regex replacements for spelling variants of the terms that distinguish families. They apply to lowercase text.
SPELLING_NORMALIZATIONS = {
    "licenc": "licens",
    r"non[\s-]commercial": "noncommercial",
    r"share[\s-]alike": "sharealike",
    r"no[\s-]?deriv(?:atives?|s)": "noderivatives",
}

# Excerpts from the licence texts and their recommended notices.
LICENSE_PASSAGES = {
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "SPDX-License-Identifier: MIT",
        "License: MIT",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "License: BSD",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "SPDX-License-Identifier: ISC",
        "License: ISC",
    ),
    "GPL": (*_gnu_notices("GNU General Public License"), "License: GPL"),
    "LGPL": _gnu_notices("GNU Lesser General Public License"),
    "AGPL": _gnu_notices("GNU Affero General Public License"),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    ),
    "Public-Domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
        "Hereby placed in the public domain.",
    ),
    PROPRIETARY_FAMILY: (
        "All rights reserved.",
        "Copyright the authors. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
    UNKNOWN: (
        "A driving license is required to rent a car, and it has to be valid for the whole of the trip.",
        "The bar is licensed to sell wine under the terms of a permit from the general public office.",
        "They were released without permission under the cover of night.",
        "This is a work on the history of copyright and of the rights of authors.",
        "Permission denied: you may not use this file or program.",
        "All seats are reserved, and human rights groups asked for permission to attend.",
        "Er fährt mit der Bahn und mit dem Bus, mit oder ohne license.",
        "The facts of the case have long been known in the public sphere and in the domain of law.",
        "See the file LICENSE for the terms and conditions of this version of the software.",
    ),
}

# A notice must contain at least one of these lowercase keywords.
LICENSING_TERMS = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
    "released under",
    "distributed under",
    "available under",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)
