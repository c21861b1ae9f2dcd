from hexleaf.cli import main

raise SystemExit(main())
