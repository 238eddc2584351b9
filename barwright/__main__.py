import sys

from barwright.cli import main

sys.exit(main())
