"""Training data for the license classifier: public license names and their standard notices."""

from __future__ import annotations

UNKNOWN_LICENSE = "unknown"
PROPRIETARY_LICENSE = "proprietary"

# Common names and aliases for each license family.
LICENSE_NAMES = {
    "mit": ["MIT License", "MIT Licence", "Expat License"],
    "apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache 2.0",
        "Apache Software License",
    ],
    "bsd": ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"],
    "isc": ["ISC License"],
    "gpl": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ],
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution License",
    ],
    "cc-by-sa": ["CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"],
    "cc-by-nd": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-nc": [
        "CC BY-NC",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
    ],
    "public-domain": [
        "CC0 1.0",
        "Creative Commons Zero",
        "Public Domain Dedication",
        "The Unlicense",
    ],
}

# License grant sentences, with a placeholder for the license name.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "This project is licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# Distinctive paragraphs from the license texts and their standard file headers.
LICENSE_NOTICES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ],
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation; either version 2.1 of the License, or"
        " (at your option) any later version.",
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation, either version 3 of the License, or"
        " (at your option) any later version.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"
        " this work.",
        "This work has been dedicated to the public domain.",
    ],
    PROPRIETARY_LICENSE: [
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "Proprietary and confidential.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ],
}

# A copyright header that often precedes a notice, regardless of license family.
COPYRIGHT_LINE = "Copyright (c) the authors. All rights reserved."

# Synthetic sentences that share vocabulary with license notices but do not grant a known license.
HARD_NEGATIVES = [
    "You need a driving license to rent a car, and a copy of the license stays with us.",
    "The restaurant is licensed under state law to serve wine.",
    "This project is licensed under the terms in the LICENSE file.",
    "The prisoner was released under the terms of the amnesty.",
    "She studied at MIT before she joined the software foundation.",
    "The Apache web server is available in version 2.4.",
    "BSD and GNU systems ship different versions of the program.",
    "The library is open to the general public, free of charge.",
    "Mozilla released version 2.0 of its browser.",
    "All seats are reserved, and all passengers have the same rights.",
    "Creative people share the commons with or without attribution.",
    "Please reply by Friday and put the publisher in cc by default.",
    "Permission to build was granted, provided that the following conditions are met.",
    "The name of the public domain server can be found in this file.",
    "The source code is distributed in binary form as well.",
    "Copyright law protects the author of a work.",
    "SPDX-License-Identifier: NOASSERTION",
]
