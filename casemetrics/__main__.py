from casemetrics.cli import main

main()
