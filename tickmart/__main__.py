import sys

from tickmart.cli import main

sys.exit(main())
