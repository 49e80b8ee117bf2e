"""Wordings held out from license model training, labeled with the license families they declare.

All works and people mentioned are fictional.
"""

NOTICES = {
    "Shared under a Creative Commons Attribution-Non Commercial 4.0 International License.": [
        "CC-BY-NC"
    ],
    "This essay comes with a Creative Commons Attribution-NoDerivs 4.0 International License.": [
        "CC-BY-ND"
    ],
    "Licensed under the Apache License, Version 2.0. Images: all rights reserved.": [
        "Apache",
        "Proprietary",
    ],
    "Text is available under the Creative Commons Attribution-ShareAlike License; additional terms "
    "may apply.": ["CC-BY-SA"],
    "Use of this source code is governed by a BSD-style license that can be found in the LICENSE "
    "file.": ["BSD"],
    "// SPDX-License-Identifier: MIT\n// SPDX-License-Identifier: AGPL-3.0-only": [
        "AGPL",
        "MIT",
    ],
    "The toolkit is free software, distributed under the GPLv2.": ["GPL"],
    "Our parser is open-sourced software licensed under the MIT license.": ["MIT"],
    "The gem is available as open source under the terms of the MIT License.": ["MIT"],
    "Code released under the ISC licence, documentation under CC BY 3.0.": [
        "CC-BY",
        "ISC",
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL"
    ],
    "The bindings come under LGPL-2.1 or any later version.": ["LGPL"],
    "The server is provided under the GNU Affero General Public License v3.": ["AGPL"],
    "These slides are licensed CC BY-NC-SA.": ["CC-BY-NC"],
    "Licence: https://creativecommons.org/licenses/by-nd/4.0/": ["CC-BY-ND"],
    "Published under Creative Commons Attribution - No Derivative Works 3.0.": [
        "CC-BY-ND"
    ],
    "Attribution-NonCommercial-ShareAlike 4.0 International": ["CC-BY-NC"],
    "Maps may be reused under a Creative Commons Attribution Share Alike licence.": [
        "CC-BY-SA"
    ],
    "© 2021 The Authors. Published by Example Press under the CC BY license.": [
        "CC-BY"
    ],
    "This article is licensed under a Creative Commons Attribution 4.0 International License, "
    "which permits sharing and adaptation, as long as you give appropriate credit.": [
        "CC-BY"
    ],
    "The metadata is released under CC0 1.0.": ["Public-Domain"],
    "Ann Example has dedicated this work to the public domain.": ["Public-Domain"],
    "This script is released under the Unlicense.": ["Public-Domain"],
    '"license": "Apache-2.0",': ["Apache"],
    "@license MIT": ["MIT"],
    "The MIT License (MIT)\n\nCopyright (c) 2019 Ann Example": ["MIT"],
    "You can use this crate under either the MIT or the Apache 2.0 license.": [
        "Apache",
        "MIT",
    ],
    "The library is distributed under the 3-clause BSD license.": ["BSD"],
    "(c) Example Ltd, ALL RIGHTS RESERVED worldwide": ["Proprietary"],
    "No part of this book may be reproduced without prior written permission.": [
        "Proprietary"
    ],
    "The fonts are for non-commercial use only.": ["Non-Commercial"],
    "The plugin is released under the GNU GPL, version 3, and comes with no warranty.": [
        "GPL"
    ],
}

NON_NOTICES = [
    "This work is not licensed under the MIT License.",
    "We compared the MIT License with others in our survey.",
    "The firmware isn't covered by the GPL.",
    "Our photographs are not made available under CC BY 4.0.",
    "The editor was never released under the Apache License.",
    "Since May the database is no longer distributed under the AGPL.",
    "Should I put my thesis under CC BY-SA?",
    "How does the LGPL differ from the GPL?",
    "The BSD license originated at a university.",
    "Some companies avoid the GNU Affero General Public License.",
    "Table 2 shows the share of repositories with the Apache License.",
    "The lecture covers copyright, the GPL and the Mozilla Public License.",
    "If the data were licensed under CC0, we could merge it.",
    "Ann Example holds a degree from MIT.",
    "Install the Apache web server under /opt.",
    "The kernel of BSD was ported in 1992.",
    "Wir fahren mit dem Zug.",
    "The engine has 125 cc.",
    "A table was reserved for all of us.",
    "The general public was not informed.",
    "The rumour has long been in the public domain.",
    "The ISC meets twice a year.",
]

# A second set, with wordings that differ more from the training templates.
ADDITIONAL_NOTICES = {
    "Everything in this folder is distributed under the Apache 2 license.": ["Apache"],
    "Examplr is MIT-licensed.": ["MIT"],
    "The icons are licensed under a CC BY-ND 4.0 licence.": ["CC-BY-ND"],
    "Model weights are released under CC-BY-NC-4.0 for research.": ["CC-BY-NC"],
    "User contributions licensed under cc by-sa.": ["CC-BY-SA"],
    "This library is free software; you can redistribute it under the terms of the GNU Lesser "
    "General Public License.": ["LGPL"],
    "Source code is subject to the MPL-2.0.": ["MPL"],
    "The corpus can be downloaded and reused under a Creative Commons Zero waiver.": [
        "Public-Domain"
    ],
    "Licence: GNU GPL v2+": ["GPL"],
    "This theme is made available under the New BSD License.": ["BSD"],
    "Permission is granted to copy this manual under the terms of the GPL.": ["GPL"],
    "We hereby release the figures under Creative Commons Attribution 2.5.": ["CC-BY"],
    "The community edition ships under the AGPLv3.": ["AGPL"],
    "Copyright 2008-2020 Example Inc. and contributors, all rights reserved.": [
        "Proprietary"
    ],
    "This file is part of Examplr, which is released under the GNU General Public License.": [
        "GPL"
    ],
    "The package as a whole has an ISC license.": ["ISC"],
    "Third-party images are not licensed under CC BY.": [],
    "The enterprise modules are neither open source nor released under the MIT License.": [],
    "Does anyone know if the font is available under the Apache License?": [],
    "The GPL has been criticised as viral.": [],
    "Our study counts projects that adopt the MIT License.": [],
    "Researchers at MIT built a small robot.": [],
    "The handbook describes what CC BY-SA means for teachers.": [],
    "A lawsuit over the LGPL was settled in June.": [],
    "Restart Apache after editing the file.": [],
    "The foundation published a new draft of the Mozilla Public License.": [],
    "Linking against code released under the GPL raises hard questions.": [],
    "Parking is reserved for staff at all times.": [],
}

# Usage restrictions that must never be classified as permissive, whichever family is detected.
RESTRICTIVE_NOTICES = [
    f"{prefix} Creative Commons Attribution{separator}{restriction} 4.0 License."
    for prefix in (
        "This work is licensed under a",
        "Licensed under MIT. Our pictures bear the",
    )
    for separator in ("-", " ", " – ", ", ")
    for restriction in (
        "Non Commercial",
        "non-commercial",
        "NC",
        "NoDerivs",
        "No Derivatives",
        "ND",
    )
] + [
    "Released under the MIT License, strictly noncommercial.",
    "Licensed under CC BY 4.0 (NC).",
]

# Open licenses combined with restrictive terms, from either a known or an unknown family.
QUALIFIED_NOTICES = [
    "Licensed under the Apache License 2.0 with the Commons Clause.",
    "Licensed under the MIT License for research purposes only.",
    "The code is released under the BSD License. The weights are solely for academic research.",
    "Distributed under the MIT License.\n\nFOR INTERNAL USE ONLY",
    "Licensed under the Business Source License 1.1. Old versions are under the Apache License.",
    "The server is under the Server Side Public License. Drivers are licensed under MIT.",
    "The client is released under the MIT License. The rest is under the Examplr Shared Licence.",
    "The tools are licensed under the GPL.\n\n# Data is subject to the Example\n# Corpus License.",
    "SPDX-License-Identifier: (MIT AND SSPL-1.0)",
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception AND (BSD-3-Clause OR LicenseRef-Ex)",
    "// SPDX-License-Identifier: MIT\n// SPDX-License-Identifier: Examplr-1.0",
]

# Open licenses combined with wording that only resembles a restriction.
UNQUALIFIED_NOTICES = {
    "Licensed under the Apache License, Version 2.0. See the License for the limitations under the "
    "License.": "Apache",
    "Licensed to Example under one or more contributor license agreements. The authors license "
    "this file to you under the Apache License.": "Apache",
    "Released under the MIT License. Patches are accepted under the same license.": "MIT",
    "Released under the MIT License. The flag is only for tests.": "MIT",
    "This work is licensed under a Creative Commons Attribution 4.0 License.": "CC-BY",
    "SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note": "GPL",
}

# Notices for less common license families, plus hard negatives.
RARE_LICENSE_NOTICES = {
    "This program is made available under the terms of the Eclipse Public License 2.0.": [
        "EPL"
    ],
    "The runtime is distributed under EPL-1.0.": ["EPL"],
    "The manual may be copied under the GNU Free Documentation License, Version 1.3.": [
        "GFDL"
    ],
    "Older articles are licensed under the GFDL.": ["GFDL"],
    "Map data is available under the Open Database License.": ["ODbL"],
    "License: ODbL 1.0": ["ODbL"],
    "Use of this software is governed by the Business Source License.": [
        "Source-Available"
    ],
    "The engine is licensed under the Elastic License 2.0.": ["Source-Available"],
    "SPDX-License-Identifier: BUSL-1.1": ["Source-Available"],
    "Versions since 2018 are published under the Server Side Public License.": [
        "Source-Available"
    ],
    "For research use only.": ["Limited-Use"],
    "The recordings are provided for educational purposes only.": ["Limited-Use"],
    "This font is free for personal use only.": ["Limited-Use"],
    "The corpus may be used solely for academic research.": ["Limited-Use"],
    "The eclipse drew a large public.": [],
    "The club has played in the EPL since 2004.": [],
    "The waistband is elastic.": [],
    "Several vendors have criticised the Server Side Public License.": [],
    "The fork is not licensed under the SSPL.": [],
    "The lane is only for buses.": [],
    "They built an open database of birds.": [],
    "Use only fresh eggs.": [],
}
