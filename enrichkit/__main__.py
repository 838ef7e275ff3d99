"""``python -m enrichkit --operation batch --input <tables> --output <folder>``"""

import sys

from .plans.runs import main

sys.exit(main())
