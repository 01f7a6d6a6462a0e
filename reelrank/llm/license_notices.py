"""License notice templates by license family, and hard negatives that resemble them."""

# Format strings for short notices; the placeholder is the license name.
_NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "Distributed under the terms of {}",
    "Available under {}",
)

# Common license names by family.
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "Apache": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD": ("the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"),
    "ISC": ("the ISC License",),
    "GPL": (
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "the GPLv2",
        "the GPLv3",
    ),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL"),
    "MPL": ("the Mozilla Public License 2.0", "the MPL 2.0"),
    "EPL": ("the Eclipse Public License",),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": ("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike License"),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "the Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "the Creative Commons Attribution-NonCommercial License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}

# SPDX identifiers by family.
_SPDX_IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "MPL": ("MPL-2.0",),
    "EPL": ("EPL-2.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation"
)

# Opening sentences of the license texts or their recommended file headers.
_LICENSE_OPENINGS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "GPL": (_GNU_HEADER.format("General"),),
    "LGPL": (_GNU_HEADER.format("Lesser General"),),
    "AGPL": (_GNU_HEADER.format("Affero General"),),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
}

# All templates as (family, notice text) pairs.
LICENSE_TEMPLATES = (
    *(
        (f, fmt.format(name))
        for f in _LICENSE_NAMES
        for name in _LICENSE_NAMES[f]
        for fmt in _NOTICE_FORMATS
    ),
    *(
        (f, f"SPDX-License-Identifier: {name}")
        for f, ids in _SPDX_IDENTIFIERS.items()
        for name in ids
    ),
    *(
        (f, opening)
        for f, openings in _LICENSE_OPENINGS.items()
        for opening in openings
    ),
)

# Sentences that share words with notices but grant no license, or name one outside the known families.
HARD_NEGATIVES = (
    *(
        fmt.format("the Harbour Community License, version 2.0")
        for fmt in _NOTICE_FORMATS
    ),
    "SPDX-License-Identifier: Zlib",
    "You need a driving license to rent a car",
    "The restaurant is licensed to serve the general public",
    "The suspect was released under supervision",
    "She studied at MIT and worked on free software",
    "Wir fahren mit dem Zug",
    "The Apache web server reached version 2.0 long ago",
    "The gnu is a large antelope, and the lesser kudu a smaller one",
    "Mozilla released a new version to the public",
    "The eclipse was watched by the general public",
    "BSD systems are distributed in source and binary form",
    "All seats are reserved",
    "Human rights are for all",
    "The House of Commons debated creative work and its attribution",
    "Send a copy by mail and cc any person who needs the files",
    "Permission to land was granted free of charge",
    "The domain is public, but the source code is confidential",
    "The final scores were 4 0, 3 0, 2 1 and 1 0",
    "Read the terms and conditions before you use or modify this program",
)
