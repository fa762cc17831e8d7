import sys

from fundnav.cli import main

sys.exit(main())
