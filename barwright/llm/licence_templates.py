"""Templates for each licence family: standard notices and distinctive sentences from the full licence texts."""

TEMPLATES: dict[str, tuple[str, ...]] = {
    "agpl": (
        "Licensed under the GNU Affero General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"
        " as published by the Free Software Foundation",
        "GNU Affero General Public License Version 3",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        "www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 2-Clause License",
        "Licensed under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "cc-by": (
        "licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
        "creativecommons.org/licenses/by/4.0",
    ),
    "cc-by-nc": (
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "creativecommons.org/licenses/by-nc/4.0",
    ),
    "cc-by-nd": (
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Licensed under CC BY-ND 4.0",
        "creativecommons.org/licenses/by-nd/4.0",
    ),
    "cc-by-sa": (
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "available under the Creative Commons Attribution-ShareAlike License",
        "Licensed under CC BY-SA 4.0",
        "creativecommons.org/licenses/by-sa/4.0",
    ),
    "gpl": (
        "Licensed under the GNU General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation",
        "GNU General Public License Version 2",
        "GNU General Public License Version 3",
        "SPDX-License-Identifier: GPL-2.0",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
        " fee is hereby granted",
        "Licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
        " as published by the Free Software Foundation",
        "GNU Lesser General Public License Version 3",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
        "Licensed under the MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "has waived all copyright and related or neighboring rights to this work",
        "CC0 1.0 Universal Public Domain Dedication",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Alternative prefixes for notices that begin with "Licensed under".
NOTICE_PREFIXES = (
    "released under",
    "distributed under",
    "available under",
    "this work is licensed under",
)

# Training examples for the unknown class: sentences that resemble a notice but match none of the families.
HARD_NEGATIVES = (
    "Licensed under the terms of the enclosed agreement",
    "Licensed under the Eclipse Public License, Version 2.0",
    "Licensed under the Open Government Licence",
    "Licensed under the Artistic License 2.0",
    "SPDX-License-Identifier: Zlib",
    "The restaurant is licensed under the state liquor law",
    "You may renew a driving license at the office of the general public",
    "Version 3 of the software was published by the foundation, and version 4.0 is free of charge",
    "All rights of the tenants are subject to the terms of the lease",
    "The seats were reserved for all members",
    "She studied at MIT and wrote source code for the Apache web server",
    "Permission to use the hall is granted provided that the following rules are met",
    "The GNU project and Creative Commons were both founded by professors",
    "No part of this work was done in the public garden",
)
