"""Reference texts for licence classifier training and template matching."""

# Standard notices and characteristic sentences from public licences, keyed by family.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "BSD": (
        "Distributed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-2.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is marked with CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright 2020 the authors. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced or transmitted in any form without the prior written "
        "permission of the publisher.",
    ),
}

# Hard negatives: synthetic sentences that share vocabulary with the notices but grant no licence.
OTHER_PROSE = (
    "She studied at MIT and was released from her contract under a cloud.",
    "Wir fahren mit dem Zug und kommen mit Freunden.",
    "You need a valid driving license to rent a car.",
    "The restaurant is licensed to sell wine under the new rules.",
    "The general public can visit the library free of charge.",
    "The Apache people have lived in the southwest for centuries.",
    "Restart the Apache server after you modify this file.",
    "A gnu is a large antelope, and the lesser kudu is a smaller one.",
    "Version 2.0 of the program was released last week.",
    "All seats are reserved for members of the foundation.",
    "Human rights are protected under international law.",
    "The House of Commons debated support for creative work.",
    "Send the report by Friday and cc the project team.",
    "The attribution of this painting is subject to debate.",
    "Permission was granted to build under the following conditions.",
    "The source code is distributed over several files, with documentation.",
    "Mozilla published a new version of its browser for BSD and Linux.",
    "Register a domain before the site is available to the public.",
    "No part of the road may be used without prior notice.",
    "The authors thank the publisher for a copy of the text.",
    "Offices in Raleigh, NC, Fargo, ND and Adelaide, SA.",
    "Choosing a software license is a question of copyright and of terms.",
)
# Notices for licences outside the supported families.
OTHER_NOTICES = (
    "Licensed under the Eclipse Public License, version 2.0.",
    "Released under the Artistic License.",
    "This font is licensed under the SIL Open Font License.",
    "Distributed under the Boost Software License.",
    "SPDX-License-Identifier: Zlib",
)

# English stop words. N-grams made up only of these do not help identify a licence.
STOP_WORDS = (
    "a an and any are as at be by can for from if in into is it may no not of on one or that the this to was with you"
).split()
