FROM supply_beside_surge
