from scorewright.cli import main

main()
