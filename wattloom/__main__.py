from wattloom.cli import main

main()
