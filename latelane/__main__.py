import sys

from latelane.cli import main

sys.exit(main())
