import sys

from specyard.cli import main

sys.exit(main())
