FROM lift
