"""Training data for the licence scanner: licence names, standard notice texts, and sentences that mention them."""

from collections.abc import Iterator

# Labels for a paragraph that is not a licence notice, and for a notice outside the known families.
NONE = "none"
UNKNOWN = "unknown"

# Common licence names and identifiers, by family.
NAMES = {
    "MIT": ("MIT", "the MIT License", "the MIT licence", "the Expat License"),
    "Apache": (
        "Apache-2.0",
        "the Apache License",
        "the Apache License, Version 2.0",
        "the Apache Software License",
    ),
    "BSD": (
        "BSD",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "the New BSD License",
        "a BSD-style license",
    ),
    "ISC": ("ISC", "the ISC License", "the ISC licence"),
    "GPL": (
        "GPL",
        "GPLv2",
        "GPLv3",
        "GPL-3.0-or-later",
        "the GNU GPL",
        "the GNU General Public License",
        "the GNU General Public License, version 2",
    ),
    "LGPL": (
        "LGPL",
        "LGPLv3",
        "LGPL-2.1-only",
        "the GNU LGPL",
        "the GNU Lesser General Public License",
        "the GNU Library General Public License, version 2",
    ),
    "AGPL": (
        "AGPL",
        "AGPLv3",
        "AGPL-3.0-only",
        "the GNU AGPL",
        "the GNU Affero General Public License",
    ),
    "MPL": (
        "MPL",
        "MPL-2.0",
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
    ),
    "CC-BY": (
        "CC BY",
        "CC BY 3.0",
        "CC-BY-4.0",
        "a Creative Commons Attribution licence",
        "the Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 3.0",
        "CC-BY-SA-4.0",
        "a Creative Commons Attribution-ShareAlike licence",
        "the Creative Commons Attribution-Share Alike 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 3.0",
        "CC-BY-NC-SA-4.0",
        "CC-BY-NC-ND-4.0",
        "a Creative Commons Attribution-NonCommercial licence",
        "the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 3.0",
        "CC-BY-ND-4.0",
        "a Creative Commons Attribution-NoDerivs licence",
        "the Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "public-domain": (
        "CC0",
        "CC0-1.0",
        "the Unlicense",
        "the Creative Commons Zero Public Domain Dedication",
    ),
    "proprietary": (
        "a proprietary license",
        "a commercial license",
        "an end user license agreement",
    ),
    UNKNOWN: (
        "the Eclipse Public License",
        "the Artistic License 2.0",
        "the Boost Software License, Version 1.0",
        "the zlib License",
        "the Open Font License",
        "the European Union Public Licence",
        "a custom license",
        "the Open Government Licence, version 3",
        "the license in the accompanying file",
        "a separate licence",
    ),
}

# Excerpts from each family's standard text or header.
NOTICE_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Format strings that generate synthetic examples from licence names and standard notice texts.
NAME_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "This work is licensed under {}.",
    "This project is made available under the terms of {}.",
    "The text on this page is published under {}, unless noted otherwise.",
    "Use of this source code is governed by {}.",
    "You may use, copy and share this file under {}.",
    "Copyright (c) The Authors. All rights reserved. Licensed under {}.",
    "Content is provided subject to {}.",
)
NOTICE_FORMATS = (
    "{}",
    "Copyright (c) The Authors. {}",
    "{} See the website for details.",
    "Notice: {}",
    "Ltd. {}",
)

# Synthetic sentences that use licence vocabulary but are not licence notices.
HARD_NEGATIVES = (
    "She studied physics at MIT before moving to a public university.",
    "The MIT campus is open to the general public.",
    "The Apache web server was released in a new version.",
    "An Apache helicopter landed under the bridge.",
    "BSD and GNU systems run on this machine.",
    "The ISC meeting is subject to change.",
    "He lost his driving license last year.",
    "The restaurant is licensed to sell wine.",
    "You may apply for a fishing licence at the town hall.",
    "Only licensed electricians may do this work.",
    "All seats in the first row are reserved.",
    "The court discussed the rights of all workers.",
    "The prisoner was released under strict conditions.",
    "The book was published under a false name.",
    "Food was distributed under the supervision of the foundation.",
    "The House of Commons met in public.",
    "Creative writing is taught free of charge at the library.",
    "Please cc the authors by mail.",
    "This program is free to attend, and no permission is required.",
    "Copy the file to the source folder.",
    "The software project is made of code, text and documentation.",
    "The terms of the agreement were not noted.",
    "The attribution of the painting is in doubt.",
    "Mozilla released version 2.0 of its browser.",
    "The domain of this function is the set of all numbers above zero.",
    "See the website for details.",
    "A commercial for the new product is available on this page.",
    "The lecture covered the history of copyright law.",
    "The government of the European Union provided an international notice.",
    "It is the lesser of two evils.",
    "Use of the pool is governed by the following list of conditions.",
    "We share an open, custom form with every user.",
)

# Words too common to be informative on their own.
STOP_WORDS = frozenset(
    "a all an and any are as at be by c can for if in into is it may must no not of on one or shall that the this to "
    "v was with you".split()
)


def examples() -> Iterator[tuple[str, str]]:
    """Yield labelled paragraphs as ``(family, text)`` pairs."""
    for catalogue, formats in ((NAMES, NAME_FORMATS), (NOTICE_TEXTS, NOTICE_FORMATS)):
        for family, entries in catalogue.items():
            yield from (
                (family, fmt.format(entry)) for entry in entries for fmt in formats
            )
    yield from ((UNKNOWN, fmt.format("")) for fmt in NAME_FORMATS if "icense" in fmt)
    yield from ((NONE, sentence) for sentence in HARD_NEGATIVES)


def templates() -> Iterator[tuple[str, str]]:
    """Yield the ``(family, text)`` templates used to confirm a predicted family."""
    for catalogue in (NAMES, NOTICE_TEXTS):
        yield from (
            (family, entry)
            for family, entries in catalogue.items()
            if family != UNKNOWN
            for entry in entries
        )
