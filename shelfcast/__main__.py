import sys

from shelfcast.cli import main

sys.exit(main())
