import sys

from stallkeeper.cli import main

sys.exit(main())
